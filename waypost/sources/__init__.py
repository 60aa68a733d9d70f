"""Readers and writers for input tables, text files, place CSV and job-managed tables."""
