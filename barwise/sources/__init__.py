"""Readers and writers: raw tables, landed vendor responses and stored tables."""
