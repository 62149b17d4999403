"""Readers and writers for source tables, CSV, JSON bodies, scratch tables and job outputs."""
