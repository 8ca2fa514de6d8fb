"""Storage-agnostic DataFrame-to-DataFrame transforms."""
