"""DataFrame operators, independent of table names and paths."""
