"""Named queries over a folder of tables, and end-to-end jobs.

Every query function has the signature ``(spark, tables_dir) -> DataFrame`` and reads
the Parquet tables ``<tables_dir>/<name>.parquet`` it needs.
"""
