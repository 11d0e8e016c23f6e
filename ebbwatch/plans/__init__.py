"""Jobs. Each takes a session and paths, reads stored data, and stores its result."""
