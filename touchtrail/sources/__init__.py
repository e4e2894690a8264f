"""Readers and writers for hit files, data directory tables, CSV reports and versioned tables."""
