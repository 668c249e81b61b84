"""Named jobs over the tables.  Each is a function of ``(spark, data_dir)``."""
