"""Cleaned and intermediate relations."""
