"""Contract-driven incremental ingestion and data-quality monitoring on Apache Spark."""
