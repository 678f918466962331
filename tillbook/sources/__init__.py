"""I/O for published tables, CSV files, relational databases and the shared scratch directory."""
