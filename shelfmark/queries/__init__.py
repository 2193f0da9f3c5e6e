"""Ready-made runs of the jobs on a snapshot: functions of a session and the snapshot's folder.

The snapshot is never changed. A query that writes does so in the shared scratch folder. Where
plain SQL can state a query's result, that statement stands beside it, in DuckDB's dialect.
"""
