"""Collect Spark execution metrics for a block of code using a dedicated event log."""

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    longest_plan: int = 0


@contextmanager
def measured(spark, folder: Path):
    """Yield an ``ExecutionMetrics`` instance that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, *log_args, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield (metrics := ExecutionMetrics())
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        metrics.jobs += event["Event"] == "SparkListenerJobStart"
        metrics.longest_plan = max(
            metrics.longest_plan, len(event.get("physicalPlanDescription", ""))
        )
        if "Task Metrics" in event:
            metrics.rows_read += event["Task Metrics"]["Input Metrics"]["Records Read"]
            shuffle_write = event["Task Metrics"]["Shuffle Write Metrics"]
            metrics.rows_shuffled += shuffle_write["Shuffle Records Written"]
