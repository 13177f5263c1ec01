"""Feed configuration, file discovery and readers."""
