"""The named queries. Each is a function of a session and a folder of tables.

The folder is a store, and may also hold captures such as ``listings.parquet``. It is never changed:
a query that writes works in the session's scratch space, on a branch or a copy of the store. To
change a store for good, or to keep a job's output, call the job in ``pricelens.jobs`` itself.

``sql/`` states most queries a second time, plainly and without regard to scale, in DuckDB's SQL.
The tests hold the two against each other.
"""
