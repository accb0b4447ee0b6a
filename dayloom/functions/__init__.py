"""Column-level functions: JSON page parsing, path parsing, name splitting."""
