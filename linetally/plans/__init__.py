"""End-to-end jobs: the reports and the named queries over a folder of input tables.

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that write files take their input and output paths as arguments.
"""
