"""Writers: bucketed Parquet tables with touched-bucket merges, CSV, table registration."""
