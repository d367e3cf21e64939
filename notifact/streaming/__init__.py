"""Structured Streaming jobs that keep tables current as files, records and corrections arrive."""
