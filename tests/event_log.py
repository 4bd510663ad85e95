"""Collect execution metrics for a block of test code from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """The text of all executed physical plans, and the row counts reported by their tasks."""

    plans: str = ""
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    rows_by_operator: Counter = field(default_factory=Counter)


@contextmanager
def observed(spark):
    """Yield an `ExecutionMetrics` that is populated when the block exits."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "[!.]*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    metrics = ExecutionMetrics()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        # Spark buffers its writes, so the first and last lines may be truncated.
        complete_lines = (
            line
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        )
        for event in map(json.loads, complete_lines):
            metrics.plans += event.get("physicalPlanDescription", "")
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                for accumulable in event["Task Info"]["Accumulables"]:
                    if accumulable.get("Name") == "number of output rows":
                        metrics.rows_by_operator[accumulable["ID"]] += int(
                            accumulable["Update"]
                        )
