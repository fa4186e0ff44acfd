"""Readers and writers of the lake layers: CSV change logs, Parquet snapshots, date partitions."""
