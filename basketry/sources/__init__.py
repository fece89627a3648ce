"""Readers and writers at the edges: raw tables, landed CSV files and snapshots."""
