"""Reading and writing tables: scans, landing tables, sinks and connectors."""
