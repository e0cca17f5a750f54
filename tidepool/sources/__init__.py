"""Readers: Parquet tables by name, typed and inferred CSV, whole files, shards."""
