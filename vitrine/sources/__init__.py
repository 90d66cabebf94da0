"""Typed readers and versioned writers for the catalog, change-log and collection tables."""
