"""Generic DataFrame operators; they take column names, not weather schema."""
