"""Readers and writers: input tables, feeds, page files, databases and shared storage."""
