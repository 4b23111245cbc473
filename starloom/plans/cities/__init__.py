"""City data: coordinate parsing, country code lookups and file partitioning."""
