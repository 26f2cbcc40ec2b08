"""Job entry points. Each takes ``(spark, data_dir)``, reads that folder's tables and returns a DataFrame.

Jobs never modify the data folder. Jobs that write also take ``output``, which defaults to a new folder under
``spark.checkpoint.dir``. Load jobs run there against their own copy of the stored tables. To load into a real
warehouse, call ``tillflow.loads`` or use the CLI.

``sql/`` contains DuckDB SQL reference implementations of the exact jobs, which the tests compare against.
"""
