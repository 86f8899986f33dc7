"""Jobs: compositions of the operators over a folder of input tables.

Each public job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
input tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
