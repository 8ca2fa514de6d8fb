"""Predefined queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A plan connects the input tables to operators, jobs or streams. If a job needs working directories,
the plan runs it in a new directory under the session's checkpoint directory and returns the output
written there.
"""
