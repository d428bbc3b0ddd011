"""Ready-made jobs: each reads the raw tables from a folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<table>.parquet`` for the
raw tables. Jobs with an exact definition carry a DuckDB reference query (``*_SQL``) beside them,
written over views named after the tables; the tests compare the two.
"""
