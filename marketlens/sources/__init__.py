"""Readers of the raw sources: Parquet tables with fixed schemas, CSV files
with fixed or inferred schemas, and text-to-timestamp coercion."""
