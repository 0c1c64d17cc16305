"""Reusable relational building blocks: distance joins, keyed dedup, latest-per-key,
ordered predecessors, graph iterations and clustering, all on DataFrames."""
