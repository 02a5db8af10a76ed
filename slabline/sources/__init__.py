"""Readers and writers: staged delimited text, catalog tables, JSON feeds,
partitioned exports and the shared output folder."""
