"""Analytical queries over feeds, stores, listeners and the catalogue. None of them write tables."""
