"""Tests that compare each operator with a brute-force implementation on synthetic data."""
