"""Bookings, prices and deal sizes."""
