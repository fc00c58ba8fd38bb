"""Capture execution metrics for a block of code, including eager steps, from the Spark event log."""

from __future__ import annotations

import json
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Sessions need this setting so that file paths in scan nodes are not truncated.
FULL_PATH_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}


class JobEvents:
    """Spark listener events for the recorded jobs."""

    def __init__(self) -> None:
        self.events: list[dict] = []

    def metric(self, name: str, node_pattern: str) -> list[int]:
        """Return the metric's total for each executed plan node that matches the pattern."""
        totals: Counter[int] = Counter()
        for task in self._tasks():
            updates = (
                entry
                for entry in task["Task Info"]["Accumulables"]
                if entry.get("Name") == name
            )
            totals.update({entry["ID"]: int(entry["Update"]) for entry in updates})
        nodes = [
            node
            for event in self.events
            if "sparkPlanInfo" in event
            for node in _walk_plan_nodes(event["sparkPlanInfo"])
        ]
        matching_nodes = [
            node for node in nodes if re.search(node_pattern, node["simpleString"])
        ]
        accumulator_ids = {
            metric["accumulatorId"]
            for node in matching_nodes
            for metric in node["metrics"]
        }
        return [
            totals[accumulator_id]
            for accumulator_id in sorted(accumulator_ids & totals.keys())
        ]

    def task_count(self) -> int:
        """Return the number of tasks that ran."""
        return len(self._tasks())

    def result_bytes(self) -> int:
        """Return the total size in bytes of the task results sent to the driver."""
        return sum(task["Task Metrics"]["Result Size"] for task in self._tasks())

    def most_written_bytes(self) -> int:
        """Return the maximum shuffle plus output bytes written by one query. Queries must have run sequentially."""
        bytes_per_query = [0]
        for event in self.events:
            if event["Event"].endswith("SQLExecutionStart"):
                bytes_per_query.append(0)
            elif metrics := event.get("Task Metrics"):
                bytes_per_query[-1] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                bytes_per_query[-1] += metrics["Output Metrics"]["Bytes Written"]
        return max(bytes_per_query)

    def _tasks(self) -> list[dict]:
        return [
            event
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event
        ]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[JobEvents]:
    """Record the Spark events emitted inside the block. They are available only after it exits."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    job_events = JobEvents()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield job_events
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        job_events.events = [
            json.loads(line)
            for line in (Path(log_dir) / "log").read_text().splitlines()
        ]


def _walk_plan_nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan_nodes(child)
