"""Write job results without overwriting the output of previous runs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from itertools import chain, count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetdeed.sources.files import Folder
from fleetdeed.sources.scratch import new_scratch_path

T = TypeVar("T")

# Spreadsheet-style CSV: escape quotes by doubling them, and preserve whitespace and line breaks.
SPREADSHEET_CSV = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "json": {}, "csv": SPREADSHEET_CSV | {"header": True}}


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


class ResultFolder:
    """A job's output folder. Defaults to a new folder in shared scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or new_scratch_path(spark, "results"))
        self.path = self._folder.path

    def fresh_name(self, base_name: str) -> str:
        """Return the first unused name among "<base_name>", "<base_name> 2", and so on."""
        candidates = chain(
            [base_name], (f"{base_name} {suffix}" for suffix in count(2))
        )
        return next(name for name in candidates if not self._folder.has(name))

    def write(
        self,
        base_name: str,
        df: DataFrame,
        file_format: str = "parquet",
        per: str | None = None,
    ) -> str:
        """Write the DataFrame under an unused name and return that name.

        If `per` is set, partition the output by that column. Rebalancing coalesces small
        partitions into few files while still splitting a skewed partition across many tasks.
        """
        name = self.fresh_name(base_name)
        writer = df.hint("rebalance", per).write.partitionBy(per) if per else df.write
        writer.options(**_FORMAT_OPTIONS[file_format]).save(
            f"{self.path}/{name}", file_format, mode="errorifexists"
        )
        return name

    def read(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a stored result with an explicit schema."""
        reader = self.spark.read.options(**_FORMAT_OPTIONS[file_format])
        return reader.load(f"{self.path}/{name}", file_format, schema)

    def store(
        self,
        base_name: str,
        df: DataFrame,
        file_format: str = "parquet",
        per: str | None = None,
    ) -> DataFrame:
        """Write the DataFrame under an unused name and read it back."""
        return self.read(
            self.write(base_name, df, file_format, per), df.schema, file_format
        )

    def store_all(
        self, results: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> list[DataFrame]:
        """Store multiple results concurrently."""
        actions = [
            partial(self.store, name, df, file_format) for name, df in results.items()
        ]
        return run_concurrently(self.spark, actions)
