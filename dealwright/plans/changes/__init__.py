"""Batch jobs over the change feed."""
