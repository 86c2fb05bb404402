"""Declared schemas, table loading, extract files and saved tables."""
