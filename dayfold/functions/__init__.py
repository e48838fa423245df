"""Column expressions: counter parsing, hour buckets and id normal forms."""
