"""Warehouse lifecycle tests on a dataset small enough to verify by hand."""
