"""Table maintenance: merges, incremental updates and partial refreshes."""
