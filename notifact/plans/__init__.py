"""Predefined plans: each takes (spark, data_dir), runs one job on a data directory and returns its result.

A data directory contains an extract, its corrections and a stored star schema as `<table name>.parquet`. It is
treated as read-only. Plans that write use copies in a scratch directory, so they also serve as dry runs.
"""
