"""Models fitted to historical data using Spark aggregations over the full history."""
