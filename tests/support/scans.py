"""Extract physical operators and Parquet scan and shuffle metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def count_scanned_rows(
    spark: SparkSession, action: Callable[[], object], path_filter: str = ""
) -> int:
    """Count the rows `action` scans from Parquet tables whose path contains `path_filter`."""
    events = _capture_spark_events(spark, action)
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        acc_id for plan in plans for acc_id in _iter_scan_row_metrics(plan, path_filter)
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    updates = [update for task in tasks for update in task["Accumulables"]]
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records read across all tasks of `action`."""
    return sum(count_shuffled_rows_per_task(spark, action))


def count_shuffled_rows_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Count the shuffle records read by each task of `action`."""
    task_metrics = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


def measure_driver_result_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Sum the result bytes `action` sends to the driver, less 10 kB per task allowed for metrics."""
    task_metrics = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return sum(max(metrics["Result Size"] - 10_000, 0) for metrics in task_metrics)


def get_physical_operators(
    spark: SparkSession, action: Callable[[], object]
) -> set[str]:
    """Return the operator names in all physical plans of `action`."""
    nodes = [
        event["sparkPlanInfo"]
        for event in _capture_spark_events(spark, action)
        if "sparkPlanInfo" in event
    ]
    for node in nodes:
        nodes.extend(node["children"])
    return {node["nodeName"] for node in nodes}


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "scans",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in Path(log_dir, "scans").read_bytes().splitlines()
        ]


def _iter_scan_row_metrics(node: dict, path_filter: str) -> Iterator[int]:
    if (
        node["nodeName"].startswith("Scan parquet")
        and path_filter in node["metadata"]["Location"]
    ):
        accumulator_ids = {
            metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
        }
        yield accumulator_ids["number of output rows"]
    for child in node["children"]:
        yield from _iter_scan_row_metrics(child, path_filter)
