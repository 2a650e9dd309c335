"""Incremental jobs over stop events delivered as a stream of files."""
