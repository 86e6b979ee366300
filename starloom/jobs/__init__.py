"""Batch jobs that publish to a warehouse.

Each module has two kinds of function. Those named with a verb take a `Warehouse` and are the
scheduler entry points. Those taking `(spark, folder)` run a job end to end on the raw exports in
`folder`, using a temporary warehouse, and return the stored output.
"""
