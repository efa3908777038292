"""Column functions: splitting, decoding, access-log fields, times and numbers."""
