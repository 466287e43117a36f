"""Approximate queries using mergeable, single-pass sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from fleetdeed.functions.records import is_live
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY

# 2**14 registers: 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"size_p50": 0.5, "size_p90": 0.9, "size_p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
HOT_KEY_THRESHOLD = 0.003
# The error in a tracked key's count is less than 4 / TRACKED_KEYS of the total key count.
TRACKED_KEYS = 10_000
# A Bloom filter block of 8 words for 32 keys uses 2.25 bytes per key, with 0.1% false positives.
BLOCK_WORDS = 8
KEYS_PER_BLOCK = 32


def build_reach_sketches(records: DataFrame) -> DataFrame:
    """Count each dealer's live records and build HLL sketches of their assets and customers."""
    return (
        records.where(is_live())
        .groupBy("dealer_code")
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(xxhash64(*ASSET_KEY), HLL_PRECISION).alias("assets"),
            hll_sketch_agg(xxhash64("ccid"), HLL_PRECISION).alias("customers"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `build_reach_sketches`, adding their union as dealer ''."""
    all_dealers = sketches.groupBy(lit("").alias("dealer_code")).agg(
        F.sum("record_count").alias("record_count"),
        hll_union_agg("assets").alias("assets"),
        hll_union_agg("customers").alias("customers"),
    )
    return sketches.unionByName(all_dealers).select(
        "dealer_code",
        "record_count",
        hll_sketch_estimate("assets").alias("asset_estimate"),
        hll_sketch_estimate("customers").alias("customer_estimate"),
    )


def estimate_account_size_quantiles(records: DataFrame) -> DataFrame:
    """Return each dealer's maximum and approximate quantiles of live records per account."""
    estimates = percentile_approx("count", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        records.where(is_live())
        .groupBy(*ACCOUNT_KEY)
        .count()
        .groupBy("dealer_code")
        .agg(
            count("*").alias("account_count"),
            F.max("count").alias("max_size"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return query keys, ignoring case, with an estimated share of at least `HOT_KEY_THRESHOLD`."""
    candidates = call_function(
        "approx_top_k",
        lower("query_key"),
        lit(math.ceil(2 / HOT_KEY_THRESHOLD)),
        lit(TRACKED_KEYS),
    )
    return (
        keys.agg(candidates.alias("candidates"), count("*").alias("total_keys"))
        .select(
            inline("candidates").alias("serial_key", "count_estimate"), "total_keys"
        )
        .where(col("count_estimate") >= HOT_KEY_THRESHOLD * col("total_keys"))
    )


def build_serial_bloom_filter(records: DataFrame) -> DataFrame:
    """Build a case-insensitive split-block Bloom filter of live serials, with one row per block.

    A serial sets one bit in each word of one block. The filter grows with the registry, so it is
    stored as rows that are built and probed by block index, rather than as a single value.
    """
    serials = records.where(is_live()).select(lower("serial_number").alias("key"))
    distinct_count = serials.agg(approx_count_distinct("key")).first()[0]
    block_count = distinct_count // KEYS_PER_BLOCK + 1
    key = col("key")
    return (
        serials.groupBy(_block_index(key, block_count))
        .agg(*(bit_or(bit).alias(word) for word, bit in _bit_masks(key).items()))
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def probe_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_known` using a `build_serial_bloom_filter` result. False means no live record."""
    any_block = bloom_filter.select("block_count").first()
    key = lower("query_key")
    probe_keys = keys.select(
        "*", _block_index(key, any_block.block_count if any_block else 1)
    )
    all_set = least(
        *(col(word).bitwiseAND(bit) != 0 for word, bit in _bit_masks(key).items())
    )
    return probe_keys.join(bloom_filter, "block", "left").select(
        *keys.columns, coalesce(all_set, lit(False)).alias("maybe_known")
    )


def _block_index(key: Column, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count)).alias("block")


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return a key's single-bit mask for each word, each derived from six bits of a second hash."""
    digest = xxhash64(key, lit("bits"))
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(digest, 6 * word).bitwiseAND(63) for word in range(BLOCK_WORDS)
    )
    return {
        f"word_{word}": call_function("shiftleft", one, shift.cast("int"))
        for word, shift in enumerate(shifts)
    }
