"""Structured Streaming jobs over arriving files: a delivery monitor, the
monthly dimension load and the business-key audit kept current."""
