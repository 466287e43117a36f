"""Score document quality with hierarchical empirical Bayes.

A text's evidence is the log likelihood ratio of high to low quality. Low-quality text either
resembles the negative examples, as scored by a logistic regression on surface features, or is
gibberish, as scored by a character trigram model.

The prior that this evidence updates comes from other documents on the same site: the path's quality
rate, shrunk toward the host's rate, which is in turn shrunk toward the global rate. Shrinkage
strength at each level is estimated from the between-site variance, so a site with few documents
stays near the global rate and one with many is dominated by its own data.
"""

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log

from fleetdeed.llm.frames import (
    sample_labelled_docs,
    broadcast_with_worker_cache,
    apply_per_row,
    restore_columns,
    stash_columns,
    whole_text,
)
from fleetdeed.llm.spelling import Spelling
from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.scratch import materialize

SIGNALS = (
    "capitals",
    "digits",
    "symbols",
    "stuttered_words",
    "repeated_word_pairs",
    "words_ending_in_symbols",
    "one_character_words",
    "overlong_words",
    "repeated_lines",
)

# Smoothing terms for the denominators, so a few unusual words don't over-penalise a short text.
_SPARE_CHARACTERS = 30
_SPARE_WORDS = 5
_SPARE_LINES = 2
_PROSE_ENDINGS = frozenset(".,;:?)\"'")
_LONG_WORD_THRESHOLD = 25
# Log odds that a low-quality text is gibberish rather than similar to the negative examples.
_GIBBERISH_LOG_ODDS = -1.0
# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 10_000.0


def text_signals(text: str) -> list[float] | None:
    """Return the smoothed ratio for each feature in `SIGNALS`, or None if the text has no words."""
    words = text.split()
    if not words:
        return None
    characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_non_whitespace = word_lengths.sum()
    lines = [line for line in text.splitlines() if line.strip()]
    char_counts = [
        np.count_nonzero(np.strings.isupper(characters)),
        np.count_nonzero(np.strings.isdigit(characters)),
        num_non_whitespace - np.count_nonzero(np.strings.isalnum(characters)),
    ]
    word_counts = [
        sum(map(eq, words, words[1:])),
        len(words) - 1 - len(set(zip(words, words[1:]))),
        sum(word[-1] not in _PROSE_ENDINGS for word in words if not word[-1].isalnum()),
        np.count_nonzero(word_lengths == 1),
        np.count_nonzero(word_lengths > _LONG_WORD_THRESHOLD),
    ]
    return [
        *(count / (num_non_whitespace + _SPARE_CHARACTERS) for count in char_counts),
        *(count / (len(words) + _SPARE_WORDS) for count in word_counts),
        (len(lines) - len(set(lines))) / (len(lines) + _SPARE_LINES),
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on `SIGNALS`, with the positive class's log odds and spelling model."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float
    spelling: Spelling

    def evidence(self, text: Column | str = "text") -> Column:
        """Return the log likelihood ratio of high to low quality, or null if there are no words."""
        get_spelling = broadcast_with_worker_cache(
            SparkSession.active(), Spelling, self.spelling.counts
        )
        weights = self.weights
        offset = self.intercept - self.base_log_odds

        def score_text(text: str) -> float | None:
            if not (signals := text_signals(text)):
                return None
            gibberish_score = _GIBBERISH_LOG_ODDS - get_spelling().fluency(text)
            return -np.logaddexp(-np.dot(signals, weights) - offset, gibberish_score)

        return apply_per_row(score_text, "double", whole_text(text))


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 50_000,
    l2_penalty: float = 0.01,
) -> QualityClassifier:
    """Fit a classifier on up to `max_rows` documents that have a label in `labels_df`.

    `labels_df` has the columns `doc_id` and `quality` (0 or 1). Texts with no words are excluded.
    If either class is missing, the regression is skipped and the classifier rates any text with
    words as high quality unless it is gibberish.
    """
    sample_df = materialize(
        sample_labelled_docs(docs_df, labels_df, "quality", max_rows)
    )
    spelling = Spelling.learnt_from(sample_df.where("label = 1"))
    signals = apply_per_row(text_signals, "array<double>", col("text")).alias("signals")
    examples = (
        sample_df.select("doc_id", "label", signals)
        .toArrow()
        .drop_null()
        .sort_by("doc_id")
    )
    labels = examples["label"].to_numpy()
    if len(set(labels)) < 2:
        return QualityClassifier(
            (0.0,) * len(SIGNALS), 3.0, base_log_odds=3.0, spelling=spelling
        )

    features = np.column_stack(
        [np.ones(len(labels)), np.stack(examples["signals"].to_numpy())]
    )
    coefs = np.zeros(features.shape[1])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(coefs)
        )
        newton_step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * coefs
        )
        coefs += newton_step
        if np.abs(newton_step).max() < 1e-9:
            break
    intercept, *weights = coefs.tolist()
    base_log_odds = float(np.log(labels.mean() / (1 - labels.mean())))
    return QualityClassifier(tuple(weights), intercept, base_log_odds, spelling)


def pool_evidence(
    df: DataFrame,
    evidence: Column,
    host: Column,
    path: Column,
    base_log_odds: float = 0.0,
    threshold: float = 0.5,
) -> DataFrame:
    """Combine each row's evidence with a prior estimated from the other rows of its site.

    Adds `evidence`, the rates `host_posterior` and `path_posterior`, the probability `quality`, and
    the flag `keep` (`quality >= threshold`), overwriting existing columns with these names. For web
    pages, get the host and path from `urls.extract_host_and_path_prefix`. The input is read twice.

    Site rates are leave-one-out, so a row's own evidence is never double-counted. Duplicate rows
    count once per occurrence. A row with a null host is treated as its own site and gets the global
    rate. A null path is treated as ''. Null evidence (null or empty text) gives quality 0 and is
    excluded from the site rates.
    """
    scored_df = stash_columns(
        df, evidence=evidence, host=host, path=coalesce(path.cast("string"), lit(""))
    ).withColumn("vote", _sigmoid(col("evidence") + base_log_odds))
    path_stats_df = materialize(
        scored_df.groupBy("host", "path").agg(
            F.count("vote").alias("path_docs"),
            coalesce(F.sum("vote"), lit(0.0)).alias("path_votes"),
            F.sum(F.pow("vote", 2)).alias("squares"),
        )
    )
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_votes").alias("host_votes")
    )
    site_stats_df = materialize(
        skew_join(path_stats_df.drop("squares"), host_stats_df, ["host"])
    )
    prior = _estimate_prior(path_stats_df)

    def shrink_rate(level: str, prior_rate: Column, strength: float) -> Column:
        other_votes = col(f"{level}_votes") - coalesce("vote", lit(0.0))
        other_docs = col(f"{level}_docs") - col("vote").isNotNull().cast("int")
        return coalesce(
            (other_votes + strength * prior_rate) / (other_docs + strength), prior_rate
        )

    host_rate = shrink_rate("host", lit(prior.rate), prior.host_strength)
    path_rate = shrink_rate("path", host_rate, prior.path_strength)
    quality = coalesce(_sigmoid(col("evidence") + _log_odds(path_rate)), lit(0.0))
    return restore_columns(
        skew_join(scored_df, site_stats_df, ["host", "path"], "left"),
        evidence=col("evidence"),
        host_posterior=host_rate,
        path_posterior=path_rate,
        quality=quality,
        keep=quality >= threshold,
    )


@dataclass(frozen=True)
class _Prior:
    rate: float = 0.5
    host_strength: float = _STRONGEST
    path_strength: float = _STRONGEST


def _estimate_prior(path_stats_df: DataFrame) -> _Prior:
    """Fit the prior by the method of moments, using a nested ANOVA of documents, paths and hosts."""
    doc_count = col("path_docs")
    vote_sum = col("path_votes")
    host_stats_df = (
        path_stats_df.where(doc_count > 0)
        .groupBy("host")
        .agg(
            lit(1).alias("hosts"),
            F.count("*").alias("paths"),
            F.sum(doc_count).alias("docs"),
            F.sum(vote_sum).alias("votes"),
            F.sum("squares").alias("by_doc"),
            F.sum(vote_sum**2 / doc_count).alias("by_path"),
            (F.sum(vote_sum) ** 2 / F.sum(doc_count)).alias("by_host"),
            (F.sum(doc_count**2) / F.sum(doc_count)).alias("typical_path"),
            F.sum(doc_count**2).alias("path_pairs"),
            (F.sum(doc_count) ** 2).alias("host_pairs"),
        )
        .drop("host")
    )
    totals = host_stats_df.agg(
        *(F.sum(name).alias(name) for name in host_stats_df.columns)
    ).first()
    if not totals.docs:
        return _Prior()

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0.0) / dof if dof > 1e-6 else 0.0

    within_var = estimate_variance(
        totals.by_doc - totals.by_path, totals.docs - totals.paths
    )
    path_var = estimate_variance(
        totals.by_path - totals.by_host - (totals.paths - totals.hosts) * within_var,
        totals.docs - totals.typical_path,
    )
    nested_sum_squares = (totals.hosts - 1) * within_var
    nested_sum_squares += (
        totals.typical_path - totals.path_pairs / totals.docs
    ) * path_var
    host_var = estimate_variance(
        totals.by_host - totals.votes**2 / totals.docs - nested_sum_squares,
        totals.docs - totals.host_pairs / totals.docs,
    )

    def estimate_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST), _STRONGEST)
            if between_var > 1e-12
            else _STRONGEST
        )

    return _Prior(
        (totals.votes + 0.5) / (totals.docs + 1),
        estimate_strength(host_var),
        estimate_strength(path_var),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    clipped_rate = least(greatest(rate, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped_rate / (1 - clipped_rate))
