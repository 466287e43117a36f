"""Text fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A single pass over a text computes the hash of every prefix. That array gives the hash of any span
in constant time, and the longest common extension of two positions by binary search.
Positions are zero-based code point offsets. Null text is treated as empty.

Equal spans always have equal hashes. Different spans collide with a probability of about 1 in 2^62,
unless they were crafted against the fixed bases.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetdeed.llm.frames import (
    apply_per_row,
    restore_columns,
    stash_columns,
    whole_text,
    expand_struct,
)
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import first_per_key


class _PolynomialHash:
    """Polynomial hash with a fixed base and a prime modulus. Moduli of 2^n have known collisions."""

    def __init__(self, base: int, prime: int):
        self.base, self.prime = base, prime
        self.powers = np.ones(1, np.int64)

    def prefix_sums(self, digits: np.ndarray) -> np.ndarray:
        while len(self.powers) <= len(digits):
            multiplier = pow(self.base, len(self.powers), self.prime)
            self.powers = np.concatenate(
                [self.powers, self.powers * multiplier % self.prime]
            )
        sums = np.zeros(len(digits) + 1, np.int64)
        np.cumsum(digits * self.powers[: len(digits)] % self.prime, out=sums[1:])
        return sums


_POLYNOMIAL_HASHES = [
    _PolynomialHash(911_382_323, 2**31 - 1),
    _PolynomialHash(972_663_749, 2**31 - 19),
]


class PrefixHashes:
    """Prefix hash arrays for a single text, using 16 bytes per code point."""

    def __init__(self, text: str):
        digits = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        self.length = len(digits)
        self._sums = [hasher.prefix_sums(digits) for hasher in _POLYNOMIAL_HASHES]

    def fingerprint(self) -> str:
        """Return the length and hashes of the full text as 24 hex digits."""
        hashes = (
            sums.item(-1) % hasher.prime
            for hasher, sums in zip(_POLYNOMIAL_HASHES, self._sums)
        )
        return "".join(f"{part:08x}" for part in (self.length, *hashes))

    def same_span(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Check whether two spans are equal by hash. Both must be within bounds."""
        for hasher, sums, other_sums in zip(
            _POLYNOMIAL_HASHES, self._sums, other._sums
        ):
            # Each difference is the span's hash times the power at its start, so cross-multiply.
            left = sums.item(start + length) - sums.item(start)
            right = other_sums.item(other_start + length) - other_sums.item(other_start)
            diff = left * hasher.powers.item(other_start) - right * hasher.powers.item(
                start
            )
            if diff % hasher.prime:
                return False
        return True

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length of the longest common extension at these positions, in code points."""
        max_length = min(self.length - start, other.length - other_start)
        return _longest(
            max_length, lambda n: self.same_span(start, other, other_start, n)
        )

    def common_ends(self, other: "PrefixHashes") -> tuple[int, int]:
        """Return the lengths of the common prefix and the non-overlapping common suffix."""
        prefix = self.common_extension(0, other, 0)
        max_suffix = min(self.length, other.length) - prefix
        return prefix, _longest(
            max_suffix,
            lambda n: self.same_span(self.length - n, other, other.length - n, n),
        )


def _longest(limit: int, matches: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, limit + 1), True, key=lambda length: not matches(length)
    )


def fingerprint_texts(df: DataFrame, compare_with: Sequence[str] = ()) -> DataFrame:
    """Add `n_chars` and the `fingerprint` of `text`, and compare it with other text columns.

    For each column `c` in `compare_with`, add `c_fingerprint`, the common prefix and suffix lengths
    `c_prefix` and `c_suffix`, and `c_likeness`: the fraction of the longer text that they cover.
    This similarity score is 1 if and only if the texts are equal, including when both are empty.

    Rows are processed independently, so duplicates are kept. New columns overwrite same-named ones.
    """

    def fingerprint_row(text: str, *other_texts: str) -> tuple:
        hashes = PrefixHashes(text)
        values = [hashes.length, hashes.fingerprint()]
        for other in map(PrefixHashes, other_texts):
            prefix, suffix = hashes.common_ends(other)
            max_length = max(hashes.length, other.length)
            similarity = (prefix + suffix) / max_length if max_length else 1.0
            values += [other.fingerprint(), prefix, suffix, similarity]
        return tuple(values)

    dtypes = {
        "fingerprint": "string",
        "prefix": "long",
        "suffix": "long",
        "likeness": "double",
    }
    fields = ["n_chars long", "fingerprint string"]
    fields += [
        f"`{other}_{name}` {dtype}"
        for other in compare_with
        for name, dtype in dtypes.items()
    ]
    texts = map(whole_text, ["text", *compare_with])
    return expand_struct(df, apply_per_row(fingerprint_row, ", ".join(fields), *texts))


def compare_spans(docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Compare pairs of spans in documents (`doc_id`, `text`).

    For each probe (`left_id`, `left_start`, `right_id`, `right_start`, `length`), add `spans_equal`
    and the `common_extension` at those positions. A span that overruns its text never matches.
    Both outputs are null if an input is null or negative, a start is past the end of its text or a
    document is missing. Documents are deduplicated by `doc_id`, keeping the text that sorts first.
    """
    texts = first_per_key(
        docs.select("doc_id", whole_text().alias("text")), ["doc_id"], "text"
    )
    df = stash_columns(
        probes, "left_id", "right_id", "left_start", "right_start", "length"
    )
    for side in ("left", "right"):
        df = skew_join(df, texts.toDF(f"{side}_id", side), [f"{side}_id"], "left")

    cache: dict[str, PrefixHashes] = {}

    def compare(
        left: str, right: str, left_start: int, right_start: int, length: int
    ) -> tuple:
        nonlocal cache
        if None in (left, right, left_start, right_start, length):
            return None, None
        max_length = min(len(left) - left_start, len(right) - right_start)
        if min(left_start, right_start, length, max_length) < 0:
            return None, None
        cache = {text: cache.get(text) or PrefixHashes(text) for text in (left, right)}
        span_args = left_start, cache[right], right_start
        is_equal = length <= max_length and cache[left].same_span(*span_args, length)
        return is_equal, cache[left].common_extension(*span_args)

    # Sort so that probes for the same document pair reuse the cached prefix hashes.
    input_cols = map(col, ["left", "right", "left_start", "right_start", "length"])
    compared_df = df.sortWithinPartitions("right_id", "left_id").withColumn(
        "answer", apply_per_row(compare, "equal boolean, extension long", *input_cols)
    )
    return restore_columns(
        compared_df,
        spans_equal=col("answer.equal"),
        common_extension=col("answer.extension"),
    )
