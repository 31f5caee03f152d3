"""Writers for monthly Parquet folders, versioned tables, text exports and the catalog."""
