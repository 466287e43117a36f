"""Column expressions for ownership records, and conversion between flat and nested schemas."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, struct, when

from fleetdeed.functions.text import blank_to_null, null_to_blank

# Report columns, in output order, mapped to their paths in the nested schema.
RECORD_PATHS = {
    "serial_number": "metadata.serialNumber",
    "make_code": "metadata.makeInfo.code",
    "make_name": "metadata.makeInfo.name",
    "model": "metadata.model",
    "model_year": "metadata.modelYear",
    "asset_name": "metadata.assetName",
    "dealer_code": "ownership.dealerAssociation.dealerCode",
    "dealer_name": "ownership.dealerAssociation.dealerName",
    "dcn": "ownership.dealerAssociation.dcn",
    "dcn_name": "ownership.dealerAssociation.dcnName",
    "ccid": "ownership.ccid",
    "ccid_name": "ownership.ccidName",
    "ownership_type": "ownership.dealerAssociation.dcnOwnershipType.code",
    "status": "ownership.dealerAssociation.dcnRelationStatus.code",
}
RECORD_FIELDS = list(RECORD_PATHS)

# Published records include three additional attributes that reports omit.
PUBLISHED_PATHS = RECORD_PATHS | {
    "product_family_code": "metadata.productFamily.code",
    "product_family_name": "metadata.productFamily.name",
    "has_subscription": "ownership.dealerAssociation.dcnHasSubscription",
}


def is_live() -> Column:
    """Check whether a record is active or pending, and therefore searchable."""
    return col("status").isin("ACTIVE", "PENDING")


def is_owner() -> Column:
    """Check whether a record is the active, exclusive owner of its machine."""
    return (col("status") == "ACTIVE") & (col("ownership_type") == "OWNED")


def is_pending_transfer() -> Column:
    """Check whether a transfer request is still awaiting a decision."""
    return col("request_state") == "PENDING"


def change_kind(previous_status: Column) -> Column:
    """Classify an upsert by the record's previous status, which is null for a new record."""
    return (
        when(previous_status.isNull(), "INSERT")
        .when(previous_status == "EXPIRED", "REACTIVATE")
        .otherwise("PATCH")
    )


def display_name() -> Column:
    """Return the name used for display and search: the custom name if set, else the base name."""
    return coalesce(
        blank_to_null("custom_asset_name"), blank_to_null("base_asset_name")
    )


def visible_dcn(viewer: Column) -> Column:
    """Return the customer number, masked to null unless `viewer` is the record's dealer."""
    return when(col("dealer_code") == viewer, col("dcn"))


def report_fields() -> list[Column]:
    """Return the report columns, with '' for missing or masked values."""
    return [null_to_blank(name).alias(name) for name in RECORD_FIELDS]


def nest_fields(fields: Iterable[str], sparse: bool = False) -> list[Column]:
    """Nest flat columns into top-level record structs. If `sparse`, all-null structs are null."""

    def build_column(name: str, node: dict | str) -> Column:
        if isinstance(node, str):
            return col(node).alias(name)
        value = struct(*(build_column(*child) for child in node.items()))
        if sparse:
            value = when(coalesce(*_get_leaf_fields(node)).isNotNull(), value)
        return value.alias(name)

    return [build_column(*child) for child in _build_field_tree(fields).items()]


def flatten_fields(fields: Iterable[str]) -> list[Column]:
    """Extract nested fields as flat columns. This is the inverse of `nest_fields`."""
    return [col(PUBLISHED_PATHS[name]).alias(name) for name in fields]


def _build_field_tree(fields: Iterable[str]) -> dict:
    """Build a nested dict from the fields' paths, with the field names as leaves."""
    root = {}
    for name in fields:
        *branches, leaf = PUBLISHED_PATHS[name].split(".")
        node = root
        for branch in branches:
            node = node.setdefault(branch, {})
        node[leaf] = name
    return root


def _get_leaf_fields(node: dict | str) -> list[str]:
    if isinstance(node, str):
        return [node]
    return [leaf for child in node.values() for leaf in _get_leaf_fields(child)]
