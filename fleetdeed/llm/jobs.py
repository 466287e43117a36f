"""Corpus jobs and pipeline stages that apply production settings to a directory of tables.

The directory must contain `<table>.parquet` for each table a job reads: `documents` (doc_id, text,
lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding).

Jobs take `(spark, data_dir)` and process a whole table. Stages take `(spark, docs, data_dir)` and
transform the input DataFrame, so they can be chained. A stage passes extra columns through unless
they collide with its output names, accepts nulls in every column, and returns no rows for empty
input. Very long texts are not truncated or handled specially, so each must fit in a single task.
Classifiers are trained on the documents and labels in `data_dir`, not on the stage's input.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, when

from fleetdeed.llm.frames import restore_columns, stash_columns
from fleetdeed.llm.katz import fit_and_score
from fleetdeed.llm.merkle import build_manifest, hash_leaf
from fleetdeed.llm.minhash import MinHashConfig, cluster_near_duplicates
from fleetdeed.llm.mixing import WILDCARD, MixtureConfig, build_mixture
from fleetdeed.llm.neighbours import find_nearest_neighbours
from fleetdeed.llm.periodic_runs import RunCriteria, collapse_runs
from fleetdeed.llm.pieces import encode_texts
from fleetdeed.llm.quality import fit_quality, pool_evidence
from fleetdeed.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fleetdeed.llm.toxicity import fit_toxicity
from fleetdeed.llm.urls import extract_host_and_path_prefix
from fleetdeed.llm.warc import build_inventory, read_archives, write_archives
from fleetdeed.sources.scratch import materialize, new_scratch_path

SIMHASH = SimHashConfig(shingle_words=3, max_distance=3)
MINHASH = MinHashConfig(shingle_words=3, min_percent=85)
RUN_RULE = RunCriteria(min_exponent=4, min_length=6)
NGRAM_ORDER = 3
PIECE_MODEL = "piece_bpe_32k.model"
# Document fields hashed into each manifest leaf, in order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Curated sources by domain. All other sources default to the web domain.
DOMAINS = {
    "reference": ["src1", "src2", "src3"],
    "books": ["src4", "src5", "src6", "src7"],
}
RECIPE = MixtureConfig(
    {
        ("web",): 0.5,
        ("reference",): 0.25,
        ("books",): 0.25,
        (WILDCARD, "en"): 4.0,
        ("web", WILDCARD, "src0"): 6.0,
    },
    max_epochs=2.0,
    seed=1,
)

# Matches HTML scripts, styles, comments, tags and entities.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture: one row per sample, with its domain, tokens, epoch and draw."""
    return build_mixture(_with_domain(table(spark, data_dir, "documents")), RECIPE)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's evidence, site-level rates, quality score and keep flag."""
    docs = table(spark, data_dir, "documents")
    classifier = fit_quality(docs, table(spark, data_dir, "labels"))
    evidence_df = docs.select(
        "doc_id", "source", "lang", classifier.evidence().alias("evidence")
    )
    return _pool_by_source(materialize(evidence_df), classifier.base_log_odds)


def score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each page's visible text, pooling evidence by URL host and path."""
    classifier = fit_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    evidence = classifier.evidence(regexp_replace("html", _MARKUP_PATTERN, "\n")).alias(
        "evidence"
    )
    evidence_df = materialize(
        table(spark, data_dir, "pages").select("page_id", "url", evidence)
    )
    host, path = extract_host_and_path_prefix(col("url"))
    return pool_evidence(
        evidence_df, col("evidence"), host, path, classifier.base_log_odds
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's minimum doc_id."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents"), SIMHASH)


def score_likelihood(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding out 1/7 of them from training."""
    held_out = _is_held_out(folds=7)
    folder = folder or new_scratch_path(spark, "language-model")
    _, scores = fit_and_score(
        table(spark, data_dir, "documents"), ~held_out, folder, NGRAM_ORDER
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 1/4 of the labels from training."""
    held_out = _is_held_out(folds=4)
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read them back and return an inventory."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    return build_inventory(read_archives(spark, folder))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokenize(spark, table(spark, data_dir, "documents"), data_dir)


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(col("vec_id") % 100 == 0))


def collapse_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic word runs and its text with each collapsed to one period."""
    return collapse_runs(table(spark, data_dir, "documents"), RUN_RULE).drop("text")


def publish_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, inclusion proof, language subroot and corpus root."""
    docs = table(spark, data_dir, "documents")
    return build_manifest(
        docs, hash_leaf(*MANIFEST_FIELDS), group="lang", order="doc_id"
    )


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(table(spark, data_dir, "documents"), MINHASH)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: drop documents rejected by the quality classifier.

    Null and empty texts are dropped. Long texts are scored without truncation. Duplicate rows are
    all kept or all dropped.
    """
    classifier = fit_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    evidence_df = stash_columns(docs, "source", "lang", evidence=classifier.evidence())
    return restore_columns(
        _pool_by_source(evidence_df, classifier.base_log_odds).where("keep")
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: drop documents flagged by the toxicity model.

    Null and empty texts score the same as texts with only out-of-vocabulary words. Long texts are
    scored without truncation. Duplicate rows are all kept or all dropped.
    """
    model = fit_toxicity(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    return restore_columns(
        model.score(stash_columns(docs, "text")).where(col("predicted") == 0)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: deduplicate documents, keeping the smallest doc_id in each near-duplicate group.

    Null and empty texts form one group. Long texts are fingerprinted without truncation. At most
    one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: resample documents according to `RECIPE`, emitting each zero to two times.

    Null and empty texts are dropped. A null source is treated as a separate web source, and a null
    language as a separate language. Long texts are never truncated. Duplicate rows are each sampled
    the same number of times.
    """
    return restore_columns(
        build_mixture(
            _with_domain(stash_columns(docs, "doc_id", "text", "lang", "source")),
            RECIPE,
        )
    )


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Stage: tokenize `text` and replace it with `ids`, `n_ids` and `round_trip`.

    All rows are kept. Null and empty texts have no ids, and long texts are not truncated. The three
    outputs overwrite columns of the same names. The default model is loaded from TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_texts(docs, model_file).drop("text")


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _with_domain(docs: DataFrame) -> DataFrame:
    domain_cases = (
        when(col("source").isin(sources), domain) for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def _pool_by_source(evidence_df: DataFrame, base_log_odds: float) -> DataFrame:
    """Pool evidence using source as the host and language as the path, as documents have no URL."""
    return pool_evidence(
        evidence_df, col("evidence"), col("source"), col("lang"), base_log_odds
    )
