"""Readers and writers for tables, CSV deliveries, JSON scoring requests and small metadata files."""
