"""Exact-match searches on one or two of four fields, run in batch for a table of requests.

Searches run against the registry's records or the lookup table. With the lookup table, a search by
serial or customer number reads only that key's rows, and no search needs enrichment joins.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_overlap,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    desc_nulls_last,
    elt,
    explode,
    explode_outer,
    flatten,
    forall,
    get,
    isnull,
    lit,
    lower,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetdeed.functions.records import RECORD_PATHS, report_fields, visible_dcn
from fleetdeed.functions.text import blank_to_null
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import number_rows
from fleetdeed.operators.records import (
    prune_dimensions,
    live_records,
    enrich_for_viewer,
)
from fleetdeed.operators.search_requests import (
    MAX_SORT_KEYS,
    PROPERTIES,
    lower_unless_exact,
    parse_requests,
    build_single_request,
)
from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import RECORD_KEY
from fleetdeed.settings import READ_ONLY, Settings
from fleetdeed.sources.lookup_table import LookupTable
from fleetdeed.sources.registry_store import read_stored_registry
from fleetdeed.sources.scratch import materialize

_FIELDS = list(PROPERTIES.values())
# Two terms are cross-joined only if one has at most this many values, else matched separately.
_SHORT_LIST_MAX_SIZE = 16
# The fields that the lookup table is keyed by, mapped to their key kinds.
_KEY_KINDS = {"serial_number": "serial", "dcn": "dcn"}

Searchable = DataFrame | LookupTable


def match_requests(requests: DataFrame, records: Searchable) -> DataFrame:
    """Join each valid request from `parse_requests` to the live records matching all its terms."""
    return _plan_and_match(requests, records, _collect_request_stats(requests))


def build_sorted_results(
    matches: DataFrame, assets: DataFrame, master: MasterData
) -> DataFrame:
    """Build report columns for `match_requests` output, ranked by each request's sort order."""
    return _select_report_columns(
        enrich_for_viewer(col("viewer"), _rank_matches(matches), assets, master)
    )


def enrich_matches(
    matches: DataFrame, table: LookupTable, master: MasterData
) -> DataFrame:
    """Enrich materialized lookup table matches into published records for each request's viewer.

    The table has only the report columns and doesn't distinguish null from empty, so records are
    read from the registry at the same snapshot, filtered to the matched serial numbers.
    """
    registry = read_stored_registry(table.snapshot, matches)
    matched_keys = matches.select("request_id", "viewer", *RECORD_KEY)
    records = skew_join(matched_keys, live_records(registry.records), RECORD_KEY)
    return enrich_for_viewer(
        col("viewer"), records, registry.assets, master.near(matches)
    )


def execute_searches(
    requests: DataFrame,
    registry: Registry,
    master: MasterData,
    table: LookupTable | None = None,
) -> DataFrame:
    """Return ranked results for the output of `parse_requests`, using the lookup table if given."""
    if table:
        ranked = _rank_matches(materialize(match_requests(requests, table)))
        return _select_report_columns(
            ranked.withColumn("dcn", visible_dcn(col("viewer")))
        )
    stats = _collect_request_stats(requests)
    matches = _plan_and_match(requests, registry.records, stats)
    if not registry.dwarfs(stats.requests):
        return build_sorted_results(matches, registry.assets, master)
    matches = materialize(matches)
    return build_sorted_results(
        matches, *prune_dimensions(matches, registry.assets, master)
    )


def search_once(
    registry: Registry,
    master: MasterData,
    settings: Settings = READ_ONLY,
    table: LookupTable | None = None,
    **request,
) -> DataFrame:
    """Run a single search, given as keyword arguments named after the request columns.

    For example `serial_number="2AB12345", sort_by=["dcn"]`; filters are dictionaries. Raises
    ValueError, with the error code, if the search is invalid.
    """
    requests = build_single_request(registry.records.sparkSession, **request)
    parsed_requests = materialize(parse_requests(requests, settings))
    if error_code := parsed_requests.first().error_code:
        raise ValueError(f"Invalid search: {error_code}")
    results = execute_searches(parsed_requests, registry, master, table)
    return (
        mask_unselected_attributes(results, requests)
        .drop("request_id")
        .orderBy("position")
    )


def mask_unselected_attributes(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Null the report columns that a request's `response_attributes` don't select.

    A dotted path selects its whole subtree, and a request without paths selects everything.
    """

    def is_selected(path: str) -> Column:
        segments = path.split(".")
        ancestors = [
            ".".join(segments[:depth]) for depth in range(1, len(segments) + 1)
        ]
        return isnull("response_attributes") | arrays_overlap(
            "response_attributes", lit(ancestors)
        )

    requests_with_projection = requests.where(size("response_attributes") > 0)
    return results.join(
        requests_with_projection.select("request_id", "response_attributes"),
        "request_id",
        "left",
    ).select(
        "request_id",
        "position",
        *(
            when(is_selected(path), col(name)).alias(name)
            for name, path in RECORD_PATHS.items()
        ),
    )


def summarize_matches(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each request's status and counts of records, dealers and masked customer numbers."""
    per_dealer = matches.groupBy("request_id", "dealer_code").agg(
        count("*").alias("records")
    )
    masked_count = when(~col("dealer_code").eqNullSafe(col("viewer")), col("records"))
    counts = {
        "record_count": F.sum("records"),
        "dealer_count": count("records"),
        "withheld_count": F.sum(masked_count),
    }
    is_valid = isnull("error_code")
    return (
        requests.join(per_dealer, "request_id", "left")
        .groupBy("request_id", "error_code")
        .agg(
            when(is_valid, 200).otherwise(400).alias("status_code"),
            *(
                when(is_valid, zeroifnull(total)).alias(name)
                for name, total in counts.items()
            ),
        )
    )


def _rank_matches(matches: DataFrame) -> DataFrame:
    """Add each match's `position` in its request's sort order."""
    order = []
    for i in range(MAX_SORT_KEYS):
        # Sort direction varies by request, so each key fills an ascending or a descending column.
        key = get("sort_keys", i)
        asc_column = f"rising_{i}"
        desc_column = f"falling_{i}"
        value = col(asc_column)
        matches = matches.withColumn(
            asc_column, blank_to_null(_masked_field(key.field))
        ).withColumns(
            {
                asc_column: when(~key.descending, value),
                desc_column: when(key.descending, value),
            }
        )
        order += [asc_nulls_last(asc_column), desc_nulls_last(desc_column)]
    return number_rows(matches.drop("sort_keys"), ["request_id"], [*order, *RECORD_KEY])


def _select_report_columns(results: DataFrame) -> DataFrame:
    return results.select("request_id", col("position").cast("int"), *report_fields())


def _has_long_lists() -> Column:
    return (size("choices") > 1) & forall(
        "choices", lambda term: size(term) > _SHORT_LIST_MAX_SIZE
    )


def _collect_request_stats(requests: DataFrame) -> Row:
    """Collect planning statistics for valid requests: count, leading fields and long-list flag."""
    leading_terms = when(_has_long_lists(), col("choices")).otherwise(
        F.slice("choices", 1, 1)
    )
    fields = transform(leading_terms, lambda term: get(term, 0).field)
    return (
        requests.where(isnull("error_code"))
        .agg(
            count("*").alias("requests"),
            array_distinct(array_compact(flatten(collect_set(fields)))).alias("fields"),
            bool_or(_has_long_lists()).alias("has_long_lists"),
        )
        .first()
    )


def _plan_and_match(requests: DataFrame, records: Searchable, stats: Row) -> DataFrame:
    valid_requests = requests.where(isnull("error_code"))
    match = partial(_join_on_terms, records=records, first_fields=sorted(stats.fields))
    if not stats.has_long_lists:
        return match(valid_requests)
    large_requests = valid_requests.where(_has_long_lists())
    first_matches, second_matches = (
        match(large_requests.withColumn("choices", F.slice("choices", term, 1)))
        for term in (1, 2)
    )
    common_matches = first_matches.join(
        second_matches, ["request_id", *RECORD_KEY], "left_semi"
    )
    return match(valid_requests.where(~_has_long_lists())).unionByName(common_matches)


def _join_on_terms(
    requests: DataFrame, records: Searchable, first_fields: list[int]
) -> DataFrame:
    """Join requests and records on both terms at once.

    Joining on one term and filtering by the other would fan out each request for one machine of a
    large fleet to the whole fleet. Instead, records are first joined to the second fields that are
    requested with their values, so that both terms can be part of the join key.
    """
    probes = _build_probes(requests)
    requested_keys = probes.select(
        "first_key", col("second.field").alias("second_field")
    ).distinct()

    def get_field_value(field: str) -> Column:
        return elt(col(field) + 1, *_FIELDS)

    def build_key(field: str) -> Column:
        return _term_key(col(field), get_field_value(field), col("dealer_code"))

    keyed_records = (
        _explode_by_first_field(records, probes, first_fields)
        .where(get_field_value("first_field").isNotNull())
        .withColumn("first_key", build_key("first_field"))
    )
    candidates = keyed_records.join(requested_keys, "first_key").withColumn(
        "second_key", build_key("second_field")
    )

    # Join keys are hashes of lowercased text, so recheck the terms to remove false positives.
    return (
        skew_join(probes, candidates, ["first_key", "second_key"])
        .where(
            _matches_choice(col("first"))
            & (isnull("second") | _matches_choice(col("second")))
        )
        .drop(
            "first", "first_field", "first_key", "second", "second_field", "second_key"
        )
    )


def _explode_by_first_field(
    records: Searchable, probes: DataFrame, fields: list[int]
) -> DataFrame:
    """Return one row per live record and `first_field` on which a probe may match it."""

    def explode_fields(rows: DataFrame, fields: list[int]) -> DataFrame:
        return rows.withColumn("first_field", explode(lit(fields).cast("array<int>")))

    def read_by_key(field: int) -> DataFrame:
        field_probes = probes.where(col("first.field") == field)
        keys = materialize(field_probes.select(col("first.value").alias("query_key")))
        return explode_fields(records.under(_KEY_KINDS[_FIELDS[field]], keys), [field])

    if not isinstance(records, LookupTable):
        return explode_fields(live_records(records), fields)
    parts = [read_by_key(field) for field in fields if _FIELDS[field] in _KEY_KINDS]
    if scan_fields := [field for field in fields if _FIELDS[field] not in _KEY_KINDS]:
        parts.append(explode_fields(records.records(), scan_fields))
    parts = parts or [explode_fields(records.records().limit(0), [])]
    return reduce(DataFrame.unionByName, parts).drop("serial_key", "dcn_key")


def _build_probes(requests: DataFrame) -> DataFrame:
    """Explode each request into its combinations of term values; a record matches at most one."""

    def build_key(choice: Column) -> Column:
        return _term_key(choice.field, choice.value, col("viewer"))

    return (
        requests.withColumn("first", explode(get("choices", 0)))
        .withColumn("second", explode_outer(get("choices", 1)))
        .select("request_id", "viewer", "sort_keys", "first", "second")
        .withColumns(
            {
                "first_key": build_key(col("first")),
                "second_key": build_key(col("second")),
            }
        )
    )


def _term_key(field: Column, value: Column, dealer: Column) -> Column:
    """Hash a field and its value into a join key. Customer numbers are scoped to their dealer."""
    return xxhash64(field, lower(value), when(field == _FIELDS.index("dcn"), dealer))


def _masked_field(field: Column) -> Column:
    """Return a field masked for the viewer, so matching and sorting can't leak hidden values."""
    masked_dcn = visible_dcn(col("viewer"))
    return elt(field + 1, *(masked_dcn if name == "dcn" else name for name in _FIELDS))


def _matches_choice(choice: Column) -> Column:
    return lower_unless_exact(choice.exact, _masked_field(choice.field)) == choice.value
