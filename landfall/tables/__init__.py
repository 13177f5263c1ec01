"""Partitioned table operations: create, append, overwrite, merge and cleanup."""
