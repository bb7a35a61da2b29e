"""Structured Streaming versions of the jobs.

Each `start_*` function takes a streaming DataFrame and an output location, and returns the running
query. Restarting with the same output resumes from the checkpoint. Results are independent of
arrival order and batch size, and late data is always accepted, so no stream uses a watermark.

Functions that take `(spark, data_dir)` are the named queries: they stream all available data from a
table in the data directory and return the job's stored output.
"""
