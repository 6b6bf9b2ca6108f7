"""Sinks: versioned Parquet tables and date-partitioned outputs."""

from ledgerline.sinks.store import TableStore
from ledgerline.sinks.partitioned import write_partitions

__all__ = ["TableStore", "write_partitions"]
