"""Column expressions for parsing and interpreting text, JSON, XML, timestamp and HTTP values."""
