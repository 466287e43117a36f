"""Fuzzy matching and entity resolution for serials, company names and duplicate customers.

All three algorithms give exact results without an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetdeed.functions.fields import SERIAL_LENGTH_RANGE
from fleetdeed.functions.records import is_live
from fleetdeed.functions.text import cleaned, normalize_company_name
from fleetdeed.operators.components import find_connected_components
from fleetdeed.operators.joins import semi_join, skew_join
from fleetdeed.sources.scratch import materialize

MIN_NAME_SIMILARITY = 0.7

# Floating-point tolerance, so that a product such as 0.7 * 10 rounds to the intended integer.
_EPSILON = 1e-9
_NAME_KEY = ["dealer_code", "name"]
_BUCKET_KEY = ["dealer_code", "gram"]
# Signatures use three trigrams for names with up to this many, and two for up to twice as many.
# Longer names use one: they have too many combinations, and are too rare to need more.
_SHORT_NAME_THRESHOLD = 28


def find_serials_one_edit_away(keys: DataFrame, records: DataFrame) -> DataFrame:
    """Find the live serials at edit distance 1 from each unmatched serial key, ignoring case.

    Two strings differ by one substitution if deleting the same position makes them equal, and by
    one insertion if deleting a character of the longer gives the shorter. Both sides are joined on
    hashes of (position, remaining string), so only pairs one edit apart become candidates.
    """
    serials = (
        records.where(is_live())
        .groupBy(lower("serial_number").alias("suggested_serial"))
        .agg(count("*").alias("record_count"))
    )
    key = col("missed_key")
    serial = col("suggested_serial")
    position = col("place")
    unmatched_keys = (
        keys.where(length("query_key").between(*SERIAL_LENGTH_RANGE))
        .groupBy(lower("query_key").alias("missed_key"))
        .agg(count("*").alias("times_asked"))
        .join(serials, key == serial, "left_anti")
    )

    def explode_positions(rows: DataFrame, first: int, last: Column) -> DataFrame:
        return rows.withColumn("place", explode(sequence(lit(first), last)))

    def delete_at_position(text: Column) -> Column:
        return when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))

    serial_patterns = explode_positions(serials, 0, length(serial)).withColumn(
        "pattern", xxhash64(position, delete_at_position(serial))
    )
    substitution_hash = xxhash64(position, delete_at_position(key))
    missing_char_hash = xxhash64(position, key)
    extra_char_hash = xxhash64(lit(0), delete_at_position(key))
    query_patterns = explode_positions(unmatched_keys, 1, length(key) + 1).withColumn(
        "pattern", explode(array(substitution_hash, missing_char_hash, extra_char_hash))
    )
    return (
        query_patterns.join(serial_patterns, "pattern")
        .where(levenshtein(key, serial) == 1)
        .select(key, serial, "times_asked", "record_count")
        .distinct()
    )


def fuzzy_match_accounts(
    ledger: DataFrame, accounts: DataFrame, threshold: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Match each entry without a customer number to its dealer's closest active account by name.

    Similarity is the Jaccard index of trigrams. Each distinct name is matched once, regardless of
    how many entries and accounts share it, and exact matches skip the similarity search.
    """
    entries = (
        ledger.where(cleaned("dcn").isNull())
        .select(
            "entry_id",
            "dealer_code",
            normalize_company_name("customer_name").alias("name"),
        )
        .where(length("name") >= 3)
        .distinct()
    )
    account_names = (
        semi_join(accounts.where("is_active"), entries, ["dealer_code"])
        .select("dealer_code", normalize_company_name("dcn_name").alias("name"), "dcn")
        .where(length("name") >= 3)
    )
    # Here `dcn` is null exactly when the name appears only in ledger entries.
    names = materialize(
        account_names.unionByName(entries.select(*_NAME_KEY), allowMissingColumns=True)
        .groupBy(*_NAME_KEY)
        .agg(F.min("dcn").alias("dcn"))
    )
    exact_matches = names.where(isnotnull("dcn")).withColumn("similarity", lit(1.0))
    matches = exact_matches.unionByName(_find_most_similar_names(names, threshold))
    return skew_join(entries, matches, _NAME_KEY).select(
        "entry_id", "dealer_code", "dcn", "similarity"
    )


def build_name_signatures(
    names: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Build blocking keys for query names (null `dcn`) and candidate names (non-null `dcn`).

    Similar names share at least one `signature`. The query name's size determines the number of
    trigrams per signature, so each candidate gets signatures of every width that a similar query
    name can have.
    """

    def get_signature_width(size: Column) -> Column:
        max_width = (
            when(size <= _SHORT_NAME_THRESHOLD, 3)
            .when(size <= 2 * _SHORT_NAME_THRESHOLD, 2)
            .otherwise(1)
        )
        return least(max_width, _min_overlap(size, threshold))

    ranked = materialize(_rank_trigrams(names))
    size = col("size")
    compatible_sizes = sequence(
        _min_overlap(size, threshold), (size / threshold + _EPSILON).cast("int")
    )
    widths = explode(array_distinct(transform(compatible_sizes, get_signature_width)))
    queries = ranked.where(isnull("dcn")).withColumn("width", get_signature_width(size))
    candidates = ranked.where(isnotnull("dcn")).withColumn("width", widths)
    return _generate_signatures(queries, threshold), _generate_signatures(
        candidates, threshold
    )


def group_linked_customers(accounts: DataFrame) -> DataFrame:
    """Group customers that are linked, directly or transitively, by a shared account name."""
    customers = accounts.where(isnotnull("ccid"))
    customer_names = customers.select(
        "ccid", normalize_company_name("dcn_name").alias("name")
    ).dropna()
    # Link each customer to the minimum ccid with the same name to avoid generating all pairs.
    min_ccids = customer_names.groupBy("name").agg(F.min("ccid").alias("least"))
    roots = find_connected_components(
        skew_join(customer_names, min_ccids, ["name"]).select("ccid", "least")
    )
    roots = roots.toDF("ccid", "group_ccid")

    members = customers.select("ccid").distinct().join(roots, "ccid", "left")
    members = members.withColumn("group_ccid", coalesce("group_ccid", "ccid"))
    return skew_join(
        members, roots.groupBy("group_ccid").count(), ["group_ccid"], "left"
    ).select("ccid", "group_ccid", (zeroifnull("count") + 1).alias("group_size"))


def _trigrams(name: str) -> Column:
    return array_distinct(regexp_extract_all(name, lit(r"(?=([\p{L}\p{Nd}]{3}))")))


def _find_most_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Find the most similar account for each name without a `dcn`.

    With trigrams sorted rarest first, two similar names must share three in their prefixes (Wang
    et al., "Can We Beat the Prefix Filtering?", SIGMOD 2012). Names are joined on these triples,
    which unrelated names rarely share, even at a large dealer. Each bit that differs between two
    masks implies an unshared trigram, which prunes most remaining false positives during the join.
    """
    queries, candidates = build_name_signatures(names, threshold)
    feature_columns = ("name", "size", "mask")
    queries = queries.select("signature", "dealer_code", *feature_columns)
    candidates = candidates.select(
        "signature",
        "dealer_code",
        "dcn",
        *(col(name).alias(f"other_{name}") for name in feature_columns),
    )
    total_size = col("size") + col("other_size")
    hamming_distance = bit_count(col("mask").bitwiseXOR(col("other_mask")))
    max_overlap = least("size", "other_size", (total_size - hamming_distance) / 2)
    overlap = F.size(array_intersect(_trigrams("name"), _trigrams("other_name")))
    return (
        queries.join(_force_shuffle_join(candidates), ["signature", "dealer_code"])
        .where(max_overlap >= threshold / (1 + threshold) * total_size - _EPSILON)
        .select(*_NAME_KEY, "size", "other_name", "other_size", "dcn")
        .distinct()
        .withColumn("similarity", overlap / (total_size - overlap))
        .groupBy(*_NAME_KEY)
        .agg(
            min_by("dcn", struct(-col("similarity"), "dcn")).alias("dcn"),
            F.max("similarity").alias("similarity"),
        )
        .where(col("similarity") >= threshold)
    )


def _rank_trigrams(names: DataFrame) -> DataFrame:
    """Return each name's `grams`, rarest first within its dealer, their `size` and a bit `mask`."""
    grams = names.withColumn("gram", explode(_trigrams("name")))
    frequencies = grams.groupBy(*_BUCKET_KEY).agg(count("dcn").alias("frequency"))
    return (
        skew_join(grams, _force_shuffle_join(frequencies), _BUCKET_KEY)
        .groupBy(*_NAME_KEY, "dcn")
        .agg(
            sort_array(collect_list(struct("frequency", "gram"))).gram.alias("grams"),
            count("*").cast("int").alias("size"),
            bit_or(expr("shiftleft(1L, pmod(hash(gram), 64))")).alias("mask"),
        )
    )


def _generate_signatures(names: DataFrame, threshold: float) -> DataFrame:
    """Hash each combination of `width` trigrams that could be the first a similar name shares."""
    max_skips = col("size") - _min_overlap(col("size"), threshold)
    rows = names.withColumns({"skipped": lit(0), "signature": col("width")})
    for position in range(3):
        is_in_signature = position < col("width")
        skipped = col("skipped")
        skip_counts = sequence(
            skipped, when(is_in_signature, max_skips).otherwise(skipped)
        )
        gram = when(is_in_signature, get("grams", position + skipped))
        rows = rows.withColumn("skipped", explode(skip_counts))
        rows = rows.withColumn("signature", xxhash64("signature", gram))
    return rows


def _force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast.

    Spark estimates the size of exploded names from their compressed file. They are hundreds of
    times larger, and a broadcast would collect them all in one process.
    """
    return rows.hint("merge")


def _min_overlap(size: Column, threshold: float) -> Column:
    return ceil(threshold * size - _EPSILON).cast("int")
