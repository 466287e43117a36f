"""Normalize and deduplicate a raw command feed, and build its outbound request bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)

from fleetdeed.functions.text import (
    concat_matching_labels,
    first_matching_label,
    clean_field,
    trimmed,
)
from fleetdeed.operators.ordering import first_per_key
from fleetdeed.schemas import METADATA_FIELDS, NAME_FIELDS, UPSERT_FIELDS
from fleetdeed.settings import READ_ONLY, Settings

# Maps each command type to its request route.
ROUTES = {"UPSERT": "ownership", "EXPIRE": "expire", "TRANSFER": "transfer"}

_KEYWORD_FIELDS = ("op", "ownership_type", "decision")


def filter_by_op(raw_commands: DataFrame, op: str) -> DataFrame:
    """Filter raw commands to one operation type before any shuffle."""
    return raw_commands.where(_normalize_field("op") == op)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each command by `delivery_id`, since redeliveries may differ."""
    return first_per_key(deliveries, ["seq"], "delivery_id")


def normalize(raw_commands: DataFrame, settings: Settings = READ_ONLY) -> DataFrame:
    """Return one normalized row per command, with its acting dealer and a tracking ID.

    Generated tracking IDs depend only on `seq`, so they are stable across reruns and task retries.
    """
    fields = (
        "op",
        "principal",
        "dealer_code",
        *UPSERT_FIELDS,
        "decision",
        "reason",
        "tracking_id",
    )
    dealer = settings.acting_dealer(trimmed("party_number"))
    values = {
        name: dealer if name == "dealer_code" else _normalize_field(name)
        for name in fields
    }
    normalized = raw_commands.select(
        "seq", "ts", *(value.alias(name) for name, value in values.items())
    )
    generated_id = concat_ws("-", lit("seq"), "seq", F.hex(xxhash64("seq")))
    tracking_id = coalesce("tracking_id", generated_id)
    return first_per_key(normalized, ["seq"]).withColumn("tracking_id", tracking_id)


def build_request_bodies(commands: DataFrame) -> DataFrame:
    """Build each command's route and body struct. Fields the route doesn't accept are null."""
    op = col("op")
    is_upsert = op == "UPSERT"
    is_transfer = op == "TRANSFER"
    body_fields = {
        "serial_number": col("serial_number"),
        "dcn": when(~is_transfer, col("dcn")),
        "make_code": col("make_code"),
        "dealer_make_code": col("dealer_make_code"),
        "ownership_type_code": when(is_upsert, lower("ownership_type")),
        **{
            name: when(is_upsert, col(name))
            for name in (*METADATA_FIELDS, *NAME_FIELDS)
        },
        "status": when(is_transfer, col("decision")),
        "reason": when(is_transfer, col("reason")),
    }
    return commands.select(
        "seq",
        "dealer_code",
        "tracking_id",
        struct(*(value.alias(name) for name, value in body_fields.items())).alias(
            "body"
        ),
        first_matching_label(
            {route: op == op_name for op_name, route in ROUTES.items()}
        ).alias("route"),
    )


def serialize_request_bodies(bodies: DataFrame) -> DataFrame:
    """Serialize `build_request_bodies` output to JSON without nulls, listing the fields present."""
    field_names = bodies.schema["body"].dataType.names
    is_present = {name: col("body")[name].isNotNull() for name in field_names}
    return bodies.select(
        "seq",
        "route",
        "dealer_code",
        to_json("body", {"ignoreNullFields": "true"}).alias("body"),
        concat_matching_labels(is_present).alias("member_names"),
    )


def _normalize_field(name: str) -> Column:
    return upper(clean_field(name)) if name in _KEYWORD_FIELDS else clean_field(name)
