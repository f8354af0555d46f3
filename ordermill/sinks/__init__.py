"""Where rows land: layered Parquet tables, the lookup log and the quarantine."""
