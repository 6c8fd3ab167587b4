"""End-to-end jobs that take paths, chain operators, persist stages and report metrics."""
