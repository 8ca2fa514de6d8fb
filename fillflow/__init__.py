"""Trade-fill ledgers, round trips and trading analytics on Apache Spark."""

__version__ = "0.1.0"
