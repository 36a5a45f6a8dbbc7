"""Incremental updates to stored tables as new deal or change feed files arrive."""
