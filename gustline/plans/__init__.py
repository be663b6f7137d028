"""Jobs a data team runs: detection, validation, ingest and profiling.

Modules ending in ``_jobs`` bind the jobs to a folder of Parquet tables;
each function there takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
