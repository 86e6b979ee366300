"""Definitions of the e-commerce tables as DataFrame transformations."""
