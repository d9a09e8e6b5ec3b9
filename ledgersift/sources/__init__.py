"""I/O for source extracts, databases, stored tables and scratch storage."""
