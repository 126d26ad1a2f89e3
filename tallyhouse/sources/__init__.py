"""I/O for staged feeds, CSV deliveries and extracts, persisted tables and scratch storage."""
