"""Entry functions ``(spark, base_dir) -> DataFrame``: each reads the landing tables
below ``base_dir`` (``<name>.parquet``) and runs one job on them."""
