"""Reading and writing log tables, keyed tables and the catalog."""
