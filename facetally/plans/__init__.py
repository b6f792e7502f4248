"""Ready-made jobs. Each takes a SparkSession and a folder of Parquet tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected."""
