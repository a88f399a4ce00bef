"""Readers and writers: Parquet tables, CSV deliveries, JSON requests, exports and versioned tables."""
