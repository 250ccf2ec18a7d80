"""Helpers that read an action's input and shuffle metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows read from files or the cache."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written."""
    task_metrics = collect_task_metrics(spark, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of compressed shuffle bytes written."""
    task_metrics = collect_task_metrics(spark, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the metrics Spark logged for each of its tasks."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as log_file:
            task_end_events = (
                json.loads(line)
                for line in log_file
                if "SparkListenerTaskEnd" in line[:40]
            )
            metrics = [
                event["Task Metrics"]
                for event in task_end_events
                if "Task Metrics" in event
            ]
    assert metrics, "the action ran no task"
    return metrics
