"""Incremental jobs over export files that keep landing in a folder."""
