"""Incremental and streaming jobs over staged event files.

Staged deliveries land in a folder as Parquet line tables (file name, line
number, arrival time, raw line), one or more files per delivery. The jobs
here read that folder with Structured Streaming, or merge new deliveries
in batch, and keep their results exactly once across restarts.
"""
