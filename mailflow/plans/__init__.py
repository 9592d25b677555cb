"""Named jobs: each reads its tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
tables as ``<name>.parquet`` (``mail_files``, ``mail_feed``,
``header_values``).  The jobs only declare plans; nothing runs until the
caller writes or collects the result.
"""
