"""Star Schema Benchmark loads and queries (O'Neil et al., 2009) on the order tables."""
