"""Readers and writers for logs, RDF files and time-partitioned tables."""
