"""Writers: feature snapshots, serving tables and the alias registry."""
