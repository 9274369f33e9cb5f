"""Jobs and reports, with one package per feed.

Functions that take `(spark, data_dir)` run a job or report on a directory of Parquet tables and
return its result. The underlying jobs take DataFrames, directories or stores.
"""
