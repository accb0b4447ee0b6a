"""dayloom: daily paged-JSON dumps to bronze, silver and serving tables on
PySpark, with the views, reports and replication that keep them honest.

Subpackages: ``functions`` (column functions), ``operators`` (DataFrame to
DataFrame), ``sources`` (tables, landing files, commit log, JDBC), ``jobs``
(batch jobs), ``streaming`` (Structured Streaming jobs) and ``plans``
(table-level views with DuckDB SQL stating their results).
"""

__version__ = "0.1.0"
