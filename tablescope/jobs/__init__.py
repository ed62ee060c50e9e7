"""End-to-end jobs. Each validates and processes its input, writes its outputs and returns the main result."""
