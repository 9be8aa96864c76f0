"""Readers and writers: typed CSV shards, shard-line ingestion, result sinks, keyed state tables."""
