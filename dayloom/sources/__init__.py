"""Reading and writing day-partitioned tables and landing files."""
