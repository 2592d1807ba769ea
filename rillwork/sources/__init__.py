"""Input sources: stored tables, folders, topics, data generators and custom sources."""
