"""Restaurant receipts meet the weather: batch jobs and live tables on PySpark."""

__version__ = "0.1.0"
