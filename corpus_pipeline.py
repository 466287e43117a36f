"""Convert raw documents to token ids: filter by quality and toxicity, deduplicate, mix, tokenize.

    spark-submit corpus_pipeline.py DATA OUT

DATA contains `documents.parquet` and `labels.parquet`. OUT is a new directory for the token ids.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from fleetdeed.llm import jobs
from fleetdeed.session import build_session
from fleetdeed.sources.scratch import materialize, temporary_tables

STAGES = [
    ("quality", jobs.keep_good_quality),
    ("toxicity", jobs.keep_non_toxic),
    ("near_duplicates", jobs.keep_one_of_each),
    ("mixing", jobs.mix_sources),
    ("tokenizing", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the ids")
    args = parser.parse_args()
    spark = build_session()
    with temporary_tables(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
