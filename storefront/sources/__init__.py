"""Readers and writers: raw tables, JSON and CSV record files, seeds and mart layout."""
