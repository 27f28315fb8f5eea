"""Incremental jobs over logs that keep growing."""
