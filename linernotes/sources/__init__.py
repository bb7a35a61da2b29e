"""Readers and writers for landing tables, raw files, exports and intermediate results."""
