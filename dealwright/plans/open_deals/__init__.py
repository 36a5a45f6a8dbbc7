"""Worklists, stalled deals and score reliability."""
