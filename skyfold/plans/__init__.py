"""End-to-end jobs over a folder of stored tables.

Each job takes ``(spark, base_dir)``: ``base_dir`` holds the stored tables as
one Parquet file each (``observations.parquet``, ``responses.parquet`` ...).
"""
