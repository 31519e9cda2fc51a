"""Ready-made jobs over a folder of staged and vault tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that load write the new
table versions under the session's shared folder (``spark.sparkvault.warehouse``
or ``spark.checkpoint.dir``) and return what they wrote, read back.
"""
