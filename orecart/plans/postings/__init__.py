"""Job postings: validation, profiling and fraud detection."""
