"""Structured Streaming jobs: the tick and bar jobs and the live views beside them."""
