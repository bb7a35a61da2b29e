"""Batch jobs and reports.

Each module has two kinds of entry point. Job functions are named for an action, take DataFrames or
locations, and are called by a scheduler. Named queries take `(spark, data_dir)`: they run the same
code on the tables in a data directory, write any output to scratch space, and return the result.
"""
