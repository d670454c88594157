"""Readers and writers: raw files, stored tables, versions and documentation."""
