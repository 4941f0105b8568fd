"""Readers and writers: staged tables, CSV, JDBC, documents, extracts."""
