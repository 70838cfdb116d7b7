"""Readers and writers: source tables, JDBC connectors and warehouse table storage."""
