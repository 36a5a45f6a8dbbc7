"""Reps, teams and territories."""
