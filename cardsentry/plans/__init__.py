"""Named jobs. Each takes a SparkSession and the folder holding the ``<name>.parquet``
input tables, and returns a DataFrame (jobs that write tables return them read back)."""
