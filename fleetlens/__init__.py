"""Fleet reliability analytics on Spark.

Reads daily drive snapshots (Parquet tables, CSV files or zip archives),
profiles them, cleans them, and reports annualized failure rates by model,
manufacturer and period as lazy DataFrame operations.
"""

__version__ = "0.1.0"
