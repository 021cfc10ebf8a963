"""Incremental jobs over dump files as they land, with exactly-once results across restarts."""
