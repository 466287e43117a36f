"""Test documents for the corpus operators. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = ["an", "ber", "co", "dé", "el", "fa", "gu", "hi", "jo", "ka", "lu", "mi"]
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "st", "ra")]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]


def prose(seed: int, words: int = 80) -> str:
    return " ".join(Random(seed).choices(WORDS, _ZIPF_WEIGHTS, k=words))


LONG_TEXT = prose(-1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO",
    "É é x 🚜\x0b\x00 end",
    LONG_TEXT,
]


def edge_case_documents(first_id: int = 1000) -> list[tuple]:
    """Return rows of edge-case texts, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[4], (None, "a text without an id")]


def frame(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCS_SCHEMA,
    *extra_columns: str,
) -> DataFrame:
    """Create a DataFrame with three partitions.

    Each of `extra_columns` holds its own name as a literal, for testing column name collisions.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(table)
    return df.repartition(3).withColumns({name: lit(name) for name in extra_columns})


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
