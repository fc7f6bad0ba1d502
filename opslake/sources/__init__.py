"""Data sources and sinks: exports, versioned tables, delimited text and JDBC."""
