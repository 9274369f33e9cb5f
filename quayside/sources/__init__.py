"""Readers and writers for delimited files, landed responses, databases and versioned directories."""
