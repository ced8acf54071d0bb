"""Column expressions: DNS names, entropy aggregates, time buckets, addresses."""
