"""Readers and writers of the service's tables, logs and streams."""
