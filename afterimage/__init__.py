"""Incremental ingestion and record history on Spark, for sources that publish only their latest state."""
