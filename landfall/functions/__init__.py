"""Column expressions for paths, timestamps, JSON strings and network addresses.

All use built-in Spark functions. They return null for unparseable input regardless of ANSI mode,
and use UTC regardless of the session time zone.
"""
