"""Readers and writers for input tables, API pages, the warehouse, the SQL catalog and databases."""
