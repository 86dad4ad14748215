"""Jobs: each reads the named tables from a data folder, runs operators and writes outputs.

A job function takes ``(spark, root, ...)`` where ``root`` is the folder holding
``<table>.parquet`` datasets, and returns its result as a DataFrame. Jobs that store a
report or table write it under ``out`` or, when ``out`` is not given, under a new run
folder inside the shared ``spark.checkpoint.dir``. SQL constants beside a job state the
same result in plain SQL over the input tables and serve as its test.
"""
