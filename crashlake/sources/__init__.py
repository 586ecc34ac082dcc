"""Readers and writers: stored tables, delivered CSV lines, delimited exports and JDBC."""
