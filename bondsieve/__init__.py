"""Clean over-the-counter bond trade reports into transaction and bond-day tables with Spark."""

__version__ = "0.3.0"
