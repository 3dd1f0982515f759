"""Jobs over the raw tables of a data folder.

Each query function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns a DataFrame.  Jobs that store results
write below ``commentlab.session.fresh_dir``.
"""
