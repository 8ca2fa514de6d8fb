"""Batch jobs that build and refresh exports, ledgers and summaries."""
