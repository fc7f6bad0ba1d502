"""Structured Streaming jobs whose results are independent of arrival order, batching and restarts.

`opslake.streaming.jobs` configures them for a data directory.
"""
