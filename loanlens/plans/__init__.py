"""End-to-end jobs: each reads the lending tables from a data folder and
returns (or writes) one result.  Every job takes ``(spark, data_dir)``."""
