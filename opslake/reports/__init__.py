"""Diagnostic reports on the fleet's exports. Each report takes DataFrames and returns a DataFrame.

`opslake.reports.jobs` binds them to a data directory.
"""
