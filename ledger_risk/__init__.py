"""Credit scoring and risk analytics for on-chain lending activity, on Apache Spark."""

__version__ = "0.1.0"
