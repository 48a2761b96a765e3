"""Readers and writers: trip and weather CSV files, reports, tables."""
