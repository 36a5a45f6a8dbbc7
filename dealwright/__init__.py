"""Sales analytics for CRM exports, built on Spark DataFrames.

``plans`` contains the runnable jobs; ``operators`` and ``learning`` contain the DataFrame functions
they are built from. Run ``python -m dealwright --help`` for command-line usage.
"""

__version__ = "0.1.0"
