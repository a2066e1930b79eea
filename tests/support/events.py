"""Capture a Spark event log for a block of code and extract its task metrics and query plans."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

WRITE_PATTERN = re.compile(
    r"Arguments: file:[^,]*/(?P<folder>[^/,]+), .*\[(?P<columns>[^\[\]]*)\]$", re.M
)


class EventLog(list):
    """Spark listener events from a `recorded` block, populated when the block exits."""

    def rows_scanned(self, table: str) -> int:
        """Return the total number of rows read across all scans of a Parquet table."""
        accumulator_ids = {
            metric["accumulatorId"]
            for event in self
            for node in _walk_plan(event.get("sparkPlanInfo"))
            if f"/{table}.parquet" in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def rows_shuffled(self) -> int:
        return self._shuffled("Shuffle Records Written")

    def bytes_shuffled(self) -> int:
        return self._shuffled("Shuffle Bytes Written")

    def jobs(self) -> int:
        return sum(event["Event"] == "SparkListenerJobStart" for event in self)

    def tables_written(self) -> list[tuple[str, list[str]]]:
        """Return the directory name and columns of each table written, in write order."""
        plans = (
            event["physicalPlanDescription"]
            for event in self
            if "rootExecutionId" in event
        )
        writes = filter(None, map(WRITE_PATTERN.search, plans))
        return [(write["folder"], write["columns"].split(", ")) for write in writes]

    def operators(self) -> set[str]:
        """Return the physical operator names across all recorded plans."""
        return {
            node["nodeName"]
            for event in self
            for node in _walk_plan(event.get("sparkPlanInfo"))
        }

    def largest_share(self, of_at_least: int) -> float:
        """Measure skew as the largest fraction of a stage's shuffle records read by one task.

        Stages that read fewer than `of_at_least` shuffle records are ignored.
        """
        stages = defaultdict(Counter)
        for task in self._tasks():
            records_read = task["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            stages[task["Stage ID"]][task["Task Info"]["Index"]] = records_read
        large_stages = (
            task_reads
            for task_reads in stages.values()
            if task_reads.total() >= of_at_least
        )
        return max(
            max(task_reads.values()) / task_reads.total() for task_reads in large_stages
        )

    def _shuffled(self, metric: str) -> int:
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"][metric]
            for task in self._tasks()
        )

    def _tasks(self) -> Iterator[dict]:
        return (event for event in self if "Task Metrics" in event)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    sc = spark._jsc.sc()
    jvm = spark._jvm
    events = EventLog()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as log_file:
        events += map(json.loads, log_file)


def _walk_plan(plan: dict | None) -> Iterator[dict]:
    if plan is not None:
        yield plan
        for child in plan["children"]:
            yield from _walk_plan(child)
