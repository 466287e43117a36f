"""Helpers for collecting scan and shuffle metrics from a query's executed plan."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetdeed.sources.snapshots import Snapshot


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan as a string."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


class QueryProfile:
    """Run a query and expose metrics from its physical plan nodes."""

    def __init__(self, df: DataFrame):
        self.rows_out = len(df.toArrow())
        self._steps = list(_steps(df._jdf.queryExecution().executedPlan()))
        self.scans = self._named("Scan parquet")
        self.stored_scans = [
            scan for scan in self.scans if "fleetdeed_" in scan.nodeName()
        ]

    def rows_read(self) -> int:
        """Return the number of rows scanned from bucketed tables, before post-scan filters."""
        return _sum_metric(self.stored_scans, "numOutputRows")

    def buckets_read(self) -> int:
        return _sum_metric(self.stored_scans, "numPartitions")

    def rows_shuffled(self) -> int:
        return _sum_metric(self._named("Exchange"), "shuffleRecordsWritten")

    def _named(self, prefix: str) -> list:
        return [node for node in self._steps if node.nodeName().startswith(prefix)]


@contextmanager
def stored_reads() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that `Snapshot.read` returns for a keyed table in this context."""
    captured_dfs, original_read = [], Snapshot.read

    def read_and_capture(snapshot, layout, *args, **kwargs):
        df = original_read(snapshot, layout, *args, **kwargs)
        captured_dfs.extend([df] * bool(layout.key))
        return df

    with patch.object(Snapshot, "read", read_and_capture):
        yield captured_dfs


def count_stored_rows(folder: str) -> int:
    """Return the total row count of all Parquet files under a folder."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def _steps(plan) -> Iterator:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        yield from _steps(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
        return
    yield plan
    for i in range(plan.children().size()):
        yield from _steps(plan.children().apply(i))


def _sum_metric(nodes: list, metric: str) -> int:
    return sum(node.metrics().apply(metric).value() for node in nodes)
