"""Spark jobs that turn manually maintained case registers into analysis-ready tables.

The packages are layered in this order: ``functions`` (column expressions),
``operators`` (generic, register-independent DataFrame transformations), ``sources`` and
``sinks``, ``plans`` (the register's jobs), ``streaming`` (the same results, updated
incrementally) and ``queries`` (the jobs bound to a folder of Parquet tables).
"""

__version__ = "0.1.0"
