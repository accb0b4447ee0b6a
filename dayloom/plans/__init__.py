"""Table-level plans: each function reads the catalogue tables stored under
one folder (``<root>/<table>.parquet``) and returns a lazy DataFrame."""
