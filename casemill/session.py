"""SparkSession configuration for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs overflow the default codegen cache, and streams need the same classes every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``DEFAULT_SPARK_CONF`` and any ``extra_conf`` overrides.

    If ``master`` is omitted, ``spark-submit`` supplies it.
    """
    builder = SparkSession.builder.appName("casemill").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        # Streams open one state store per partition, so the default 200 only adds overhead locally.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, str(sc.defaultParallelism))
    return spark
