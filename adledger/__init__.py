"""Daily ad performance ETL on Spark: fetch, validate, flatten, upsert into history, and report."""
