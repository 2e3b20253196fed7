"""Jobs composed from sources, operators and sinks: the warehouse models,
their incremental refreshes, and archive ingestion."""
