"""Parse and validate search requests, including their terms, sort order and limits.

A request specifies its terms as flat fields or as structured filters. Both forms are normalised
to one schema here, so downstream code handles them the same way.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    find_in_set,
    forall,
    from_json,
    get,
    inline,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from fleetdeed.functions.text import cleaned, first_matching_label
from fleetdeed.schemas import TABLE_SCHEMAS
from fleetdeed.settings import READ_ONLY, Settings

# Filterable and sortable properties mapped to their columns, most selective first.
PROPERTIES = {
    "serialNumber": "serial_number",
    "dcn": "dcn",
    "assetName": "asset_name",
    "makeCode": "make_code",
}
FILTER_TYPE = "stringEquals"
MAX_TERMS = 2
MAX_SORT_KEYS = 3


def parse_requests(requests: DataFrame, settings: Settings = READ_ONLY) -> DataFrame:
    """Return each request's `viewer`, `form`, `term_count`, `error_code` and search criteria.

    Filters are ignored if any flat field is set. `choices` lists the distinct cleaned values of
    each term, most selective term first. In `choices` and `sort_keys`, `field` is a 0-based index
    into `PROPERTIES`. The search reads this result several times, so materialise it if it is large.
    """
    flat_fields = (
        struct(
            lit(FILTER_TYPE).alias("filter_type"),
            lit(name).alias("property_name"),
            array(cleaned(column)).alias("match_values"),
            col("case_sensitive").alias("is_case_sensitive"),
        )
        for name, column in PROPERTIES.items()
    )
    arrays = {
        name: coalesce(name, array()) for name in ("filters", "sort_by", "order_by")
    }
    arrays["flat_terms"] = F.filter(array(*flat_fields), _has_value)

    is_flat = size("flat_terms") > 0
    filter_terms = transform("filters", _with_clean_values)
    return (
        requests.withColumns(
            arrays | {"viewer": settings.acting_dealer("party_number")}
        )
        .withColumn("terms", when(is_flat, col("flat_terms")).otherwise(filter_terms))
        .select(
            "request_id",
            "viewer",
            when(is_flat, "flat").otherwise("filters").alias("form"),
            size("terms").alias("term_count"),
            _first_error_code().alias("error_code"),
            sort_array(transform("terms", _choices)).alias("choices"),
            zip_with("sort_by", "order_by", _sort_key).alias("sort_keys"),
        )
    )


def build_single_request(spark: SparkSession, **columns) -> DataFrame:
    """Build a one-row request DataFrame. Its size is known, so Spark broadcasts it in joins."""
    schema = StructType.fromDDL(TABLE_SCHEMAS["search_requests"])
    if unknown := set(columns) - set(schema.names):
        raise TypeError(f"Unknown search arguments: {sorted(unknown)}")
    row = from_json(
        lit(json.dumps({"request_id": 1} | columns)), schema, {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(array(row)))


def restrict_to_serial_and_dcn(requests: DataFrame) -> DataFrame:
    """Restrict requests to a case-insensitive search by serial, customer number or both."""
    ignored = (
        "asset_name",
        "make_code",
        "case_sensitive",
        "filters",
        "sort_by",
        "order_by",
    )
    return requests.withColumns(
        {name: lit(None).cast(requests.schema[name].dataType) for name in ignored}
    )


def lower_unless_exact(exact: Column, text: Column) -> Column:
    """Lowercase the text unless the comparison is case-sensitive."""
    return when(exact, text).otherwise(lower(text))


def _has_value(term: Column) -> Column:
    return get(term.match_values, 0).isNotNull()


def _with_clean_values(term: Column) -> Column:
    return term.withField(
        "match_values", array_compact(transform(term.match_values, cleaned))
    )


def _field_index(property_name: Column) -> Column:
    return find_in_set(property_name, lit(",".join(PROPERTIES))) - 1


def _choices(term: Column) -> Column:
    field = _field_index(term.property_name)
    exact = term.is_case_sensitive.eqNullSafe(True)

    def build_choice(value: Column) -> Column:
        return struct(field.alias("field"), value.alias("value"), exact.alias("exact"))

    # Deduplicate the strings first: on structs, array_distinct would compare every pair.
    values = transform(term.match_values, lambda text: lower_unless_exact(exact, text))
    return transform(array_distinct(values), build_choice)


def _sort_key(property_name: Column, direction: Column) -> Column:
    descending = direction.eqNullSafe("DESC")
    return struct(
        _field_index(property_name).alias("field"), descending.alias("descending")
    )


def _is_one_of(value: Column, *allowed: str) -> Column:
    return value.isin(*allowed).eqNullSafe(True)


def _is_valid_term(term: Column) -> Column:
    known = _is_one_of(term.filter_type, FILTER_TYPE) & _is_one_of(
        term.property_name, *PROPERTIES
    )
    return known & _has_value(term)


def _first_error_code() -> Column:
    term_count = size("terms")
    first_property = lower(get("terms", 0).property_name)
    is_valid_sort = (
        (size("sort_by") <= MAX_SORT_KEYS)
        & (size("order_by") <= size("sort_by"))
        & forall("sort_by", lambda name: _is_one_of(name, *PROPERTIES))
        & forall("order_by", lambda direction: _is_one_of(direction, "ASC", "DESC"))
    )
    return first_matching_label(
        {
            "NO_FILTER": term_count == 0,
            "TOO_MANY": term_count > MAX_TERMS,
            "MAKE_ALONE": (term_count == 1) & (first_property == "makecode"),
            "BAD_FILTER": ~forall("terms", _is_valid_term),
            "BAD_SORT": ~is_valid_sort,
            "PARTY_REQUIRED": isnull("viewer"),
        }
    )
