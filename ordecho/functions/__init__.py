"""Column expressions: names and identity keys, time, JSON, display values."""
