"""Column functions: JSON paths, typed extraction, URL and time helpers, strict parsing."""
