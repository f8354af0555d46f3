"""Readers for the three order routes and the product catalogue."""
