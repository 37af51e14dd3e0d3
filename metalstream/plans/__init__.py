"""Named jobs. Each takes ``(spark, root)``, where ``root`` is a folder of Parquet tables,
and returns a DataFrame."""
