"""Data sources and sinks: extracts, stages, the warehouse table and scratch storage."""
