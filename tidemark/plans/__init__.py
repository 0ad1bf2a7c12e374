"""Named jobs and reports over a data folder, each a function of ``(spark, root)``."""
