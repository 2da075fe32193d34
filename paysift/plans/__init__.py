"""End-to-end jobs over a folder of payment tables.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame; jobs that write tables put them below
the session's shared folder (``spark.checkpoint.dir``).
"""
