"""Predefined jobs over a folder of Parquet tables, each a function of ``(spark, folder)``.

Jobs that write files use a new folder under ``spark.checkpoint.dir`` and log its path; call the
functions in ``casemill.plans`` to set the output paths yourself. The ``*_sql`` modules contain
equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
