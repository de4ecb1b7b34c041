"""Trade ingestion, candles, live reports and price forecasting on Apache Spark."""

__version__ = "0.1.0"
