"""Mart delivery to downstream consumers: catalogs, file extracts and reviews of new builds."""
