"""Native column expressions (no Python UDFs) for dates, numbers, stay types and geohashes."""
