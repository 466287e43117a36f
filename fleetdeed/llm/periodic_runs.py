"""Detect periodic runs of words using string synchronising sets (Kempa and Kociumaka, 2019).

Looping generators, spam and broken templates repeat the same phrase many times. A *run* is a
maximal span in which words one `period` apart are identical, taking the smallest such period.
Checking every period would be quadratic in the text length. Instead, all periods in [t, 2t) are
found together, for each power-of-two scale t:

1. Hash every window of t words. A position is *synchronising* if the first or last of the t + 1
   windows starting from it has the minimum hash. This depends only on the next 2t words, the
   position's *context*, so every repetition of a phrase is sampled at the same offsets.
2. The distance between two synchronising positions with equal contexts is a candidate period, which
   is verified and extended by comparing the words. Four repetitions always contain such a pair.
3. Exclude windows with a much shorter period, as all of them would be synchronising. They lie
   within runs found at lower scales; the shortest periods are found by a direct scan.

Texts are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from fleetdeed.llm.frames import whole_text, expand_struct
from fleetdeed.llm.words import (
    Words,
    to_list_array,
    hash_pairs,
    offsets,
    apply_per_chunk,
)

# A run of this many periods contains two matching synchronising positions with complete contexts.
_MIN_SUPPORTED_EXPONENT = 4
_EXCLUDED_HASH = np.iinfo(np.uint32).max
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds a run must meet to be reported.

    Attributes:
        min_exponent: Minimum run length in periods. Must be at least 4.
        min_length: Minimum run length in words.
        first_scale: Periods below this are found by a direct scan. Must be a power of two. Affects
            performance only, never results.
    """

    min_exponent: int = 4
    min_length: int = 6
    first_scale: int = 4

    def __post_init__(self) -> None:
        if self.min_exponent < _MIN_SUPPORTED_EXPONENT:
            raise ValueError(
                f"Runs of fewer than {_MIN_SUPPORTED_EXPONENT} periods could be missed."
            )
        if self.first_scale < 1 or self.first_scale.bit_count() != 1:
            raise ValueError("The first scale must be a power of two.")


def collapse_runs(
    docs_df: DataFrame, rule: RunCriteria = RunCriteria(), text_col: str = "text"
) -> DataFrame:
    """Add the columns `n_words`, `runs` and `collapsed` (the text with repetitions removed).

    Words are split on ASCII whitespace and compared exactly. Each run has a `start` (a zero-based
    word index), a `length` and a `period`. Runs may overlap and are sorted by start, then period.
    The collapsed text drops every word of a run after its first period and joins the remaining
    words with single spaces.

    All rows are preserved, including duplicates. Null or empty text has no runs and collapses to
    ''. Long texts are never truncated. Existing columns with the output names are overwritten.
    """
    return expand_struct(
        docs_df,
        apply_per_chunk(
            partial(_collapse_batch, rule), _RESULT_SCHEMA, whole_text(text_col)
        ),
    )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions, or null if there are no runs.

    Repetition counts are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_runs(
    symbols: np.ndarray, lengths: np.ndarray, rule: RunCriteria
) -> np.ndarray:
    """Return the (text index, start, length, period) of each run.

    `symbols` holds the concatenated texts as non-negative IDs, and `lengths` their lengths.
    """
    sequence, text_starts = _concat_with_sentinels(symbols, lengths)
    runs = _find_short_period_runs(sequence, rule.first_scale)
    window_hashes = hash_pairs(sequence.view(np.uint64), np.uint64(1))
    scale = 1
    while len(eligible_lengths := lengths[lengths >= _MIN_SUPPORTED_EXPONENT * scale]):
        window_hashes = window_hashes[
            : eligible_lengths.sum() + len(eligible_lengths) - scale + 1
        ]
        context_hashes = hash_pairs(window_hashes[:-scale], window_hashes[scale:])
        if scale >= rule.first_scale:
            positions = build_synchronising_set(window_hashes, scale, runs)
            new_runs = list(
                _extend_candidates(
                    sequence,
                    *_find_candidate_periods(
                        positions, context_hashes[positions], scale
                    ),
                )
            )
            runs = np.vstack([runs, np.array(new_runs, np.int64).reshape(-1, 3)])
        window_hashes, scale = context_hashes, 2 * scale

    start, end, period = runs.T
    text_order = np.argsort(text_starts)
    text_index = text_order[
        np.searchsorted(text_starts[text_order], start, side="right") - 1
    ]
    rows = np.column_stack(
        [text_index, start - text_starts[text_index], end - start, period]
    )
    rows = rows[end - start >= np.maximum(rule.min_length, rule.min_exponent * period)]
    return rows[np.lexsort(rows.T[[3, 1, 0]])]


def build_synchronising_set(
    window_hashes: np.ndarray, scale: int, shorter_runs: np.ndarray
) -> np.ndarray:
    """Return the synchronising positions, given the hashes of all windows of `scale` symbols.

    `shorter_runs` holds the (start, end, period) of the runs found at all lower scales.
    """
    ranks = (window_hashes >> np.uint64(33)).astype(np.uint32)
    start, end, period = shorter_runs.T
    covers_window = (_MIN_SUPPORTED_EXPONENT * period <= scale) & (end - start >= scale)
    if covers_window.any():
        ranks[
            _build_coverage_mask(
                start[covers_window], end[covers_window] - scale + 1, len(ranks)
            )
        ] = _EXCLUDED_HASH

    rolling_min = ranks
    for level in range(scale.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << level)], rolling_min[1 << level :]
        )
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _collapse_batch(rule: RunCriteria, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    symbols = words.values.dictionary_encode().indices.to_numpy()
    text_index, start, length, period = find_runs(symbols, words.lengths, rule).T
    runs = pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS)

    word_offsets = offsets(words.lengths)
    run_starts = word_offsets[text_index] + start
    keep_mask = ~_build_coverage_mask(
        run_starts + period, run_starts + length, len(symbols)
    )
    collapsed_words = pa.ListArray.from_arrays(
        offsets(keep_mask)[word_offsets], words.values.filter(keep_mask)
    )
    fields = {
        "n_words": words.lengths,
        "runs": to_list_array(runs, np.bincount(text_index, minlength=len(texts))),
        "collapsed": pc.binary_join(collapsed_words, pa.scalar(" ", words.values.type)),
    }
    return pa.record_batch(fields).to_struct_array()


def _concat_with_sentinels(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all texts into one sequence and return it with each text's start offset.

    Each text is followed by a unique sentinel that no run can cross. Texts are ordered longest
    first, so those long enough for a given scale form a prefix of the sequence.
    """
    longest_first = np.argsort(-lengths)
    text_offsets = offsets(lengths[longest_first] + 1)
    starts = text_offsets[np.argsort(longest_first)]
    sequence = -1 - np.arange(text_offsets[-1])
    sequence[
        np.arange(len(symbols)) + np.repeat(starts - offsets(lengths)[:-1], lengths)
    ] = symbols
    return sequence, starts


def _find_short_period_runs(sequence: np.ndarray, first_scale: int) -> np.ndarray:
    """Return the (start, end, period) of each run whose period is below `first_scale`."""
    runs_by_period = [np.empty((0, 3), np.int64)]
    for period in range(1, first_scale):
        is_repeat = sequence[period:] == sequence[:-period]
        start, end = (
            np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        spans = np.column_stack([start, end + period, np.full_like(start, period)])
        runs_by_period.append(
            spans[end + period - start >= _MIN_SUPPORTED_EXPONENT * period]
        )
    # Deduplicate by (start, end), since multiples of a period produce the same span.
    runs = np.vstack(runs_by_period)
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _find_candidate_periods(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (positions, distances) for contexts that next recur within [scale, 2 * scale)."""
    order = np.argsort(context_hashes, kind="stable")
    positions = positions[order]
    context_hashes = context_hashes[order]
    distances = np.diff(positions)
    is_candidate = (
        (context_hashes[1:] == context_hashes[:-1])
        & (distances >= scale)
        & (distances < 2 * scale)
    )
    return positions[:-1][is_candidate], distances[is_candidate]


def _extend_candidates(
    sequence: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend candidates in both directions into runs, skipping later ones in the same span."""
    candidates = np.sort(periods * len(sequence) + positions)
    index = 0
    while index < len(candidates):
        period, position = divmod(int(candidates[index]), len(sequence))
        base = sequence[:-period]
        shifted = sequence[period:]
        start = position - _common_prefix_length(
            base[:position][::-1], shifted[:position][::-1]
        )
        stop = position + _common_prefix_length(base[position:], shifted[position:])
        if stop + period - start >= _MIN_SUPPORTED_EXPONENT * period:
            yield start, stop + period, period
        index = candidates.searchsorted(period * len(sequence) + stop, side="right")


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time linear in the result."""
    scan_length = 64
    while not (mismatches := left[:scan_length] != right[:scan_length]).any():
        if scan_length >= len(left):
            return len(left)
        scan_length *= 4
    return int(mismatches.argmax())


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any of the possibly overlapping ranges."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=size)[:size] for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0
