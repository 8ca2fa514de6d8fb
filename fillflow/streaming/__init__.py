"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Fills can arrive weeks late and must never be dropped, so these jobs do not use watermarks. State
that would grow without bound in a state store is kept in partitioned tables instead, and each
micro-batch reads and rewrites only the part it affects.
"""
