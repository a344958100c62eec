"""Readers and writers for tables, delivered files and versioned output directories."""
