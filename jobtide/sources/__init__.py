"""Readers and writers: input tables, landed pages, the store, archives and CSV exports."""
