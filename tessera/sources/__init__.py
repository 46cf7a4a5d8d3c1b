"""Sources and sinks: Parquet tables, raw CSV catalogs, CSV exports and snapshots."""
