"""Structured Streaming jobs that process all new data, commit it exactly once, and stop.

State is kept in the target table rather than a state store, so no watermark is needed and
late-arriving records are never dropped.
"""
