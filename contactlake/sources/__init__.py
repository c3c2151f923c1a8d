"""Readers and writers: the raw document zone, partition pruning by date,
the partitioned Parquet zone and staged warehouse tables."""
