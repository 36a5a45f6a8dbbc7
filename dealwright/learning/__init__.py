"""Models trained on historical deals.

Spark aggregates the deals; NumPy only operates on fixed-size summaries.
"""
