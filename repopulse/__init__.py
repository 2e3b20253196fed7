"""repopulse: repository activity analytics on Apache Spark.

The package turns hourly archives of public repository events into a
day-partitioned raw table, a flat event table, a repository-language table
and daily activity facts, and answers questions about activity over time.
Everything is expressed with the DataFrame API so Catalyst plans the work
and it scales from a laptop to a cluster.
"""

__all__ = ["session", "schemas"]
