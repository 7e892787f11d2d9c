"""Readers and writers for URLs, archives, census CSV files, warehouse tables and databases."""
