"""Structured Streaming jobs that keep warehouse tables up to date.

Functions named `start_...` take a streaming DataFrame or a folder and return the running query.
Those taking `(spark, folder)` replay the raw exports in `folder` through one of these queries,
restarting it between batches, and return the resulting table.
"""
