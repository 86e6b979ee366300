"""End-to-end tests of the named queries on the sample datasets and a dirty dataset."""
