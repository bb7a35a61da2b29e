"""Spark jobs that turn an album-review feed into linked records, graphs and playlists."""

__version__ = "0.1.0"
