"""Validate normalised commands. Errors are recorded per row and never fail the run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from fleetdeed.error_codes import (
    ACCOUNT_UNUSABLE,
    DCN_MISSING,
    MAKE_MISSING,
    MAKE_UNKNOWN,
    NOT_ENTITLED,
    SHORTHAND_UNKNOWN,
    WRITES_DISABLED,
)
from fleetdeed.functions.fields import get_field_errors
from fleetdeed.functions.text import first_matching_label
from fleetdeed.operators.commands import ROUTES
from fleetdeed.registry import MasterData
from fleetdeed.schemas import ACCOUNT_KEY
from fleetdeed.settings import Settings

_FORBIDDEN_ERROR_CODES = (NOT_ENTITLED, WRITES_DISABLED, "NOT_OWNER")


def skip_reason() -> Column:
    """Return the reason a command is too incomplete to submit, or null if it can be submitted."""
    op, decision = col("op"), col("decision")
    is_transfer = op == "TRANSFER"
    return first_matching_label(
        {
            "BAD_OP": op.isNull() | ~op.isin(*ROUTES),
            "SERIAL_REQUIRED": isnull("serial_number"),
            DCN_MISSING: isnull("dcn") & ~is_transfer,
            **_make_field_errors(),
            "BAD_DECISION": is_transfer
            & (decision.isNull() | ~decision.isin("APPROVED", "REJECTED")),
            "REASON_REQUIRED": is_transfer
            & (decision == "REJECTED")
            & isnull("reason"),
        }
    )


def party_error_code() -> Column:
    """Return an error code if the command has no acting dealer, otherwise null."""
    return when(isnull("dealer_code"), "PARTY_REQUIRED")


def is_entitled() -> Column:
    """Return whether the caller is in the joined `entitled_principals` array. Never null."""
    return coalesce(array_contains("entitled_principals", col("principal")), lit(False))


def make_alias_entry() -> Column:
    """Return the first entry in the joined `dealer_makes` array matching `dealer_make_code`."""
    position = array_position("dealer_makes.dealer_make_code", col("dealer_make_code"))
    return get("dealer_makes", (position - 1).cast("int"))


def resolve_makes(commands: DataFrame, master: MasterData) -> DataFrame:
    """Join each command to its dealer and its make, given directly or as a dealer-specific alias.

    `make_code` is replaced with the resolved make. If there is none, `make_error` holds the reason.
    """
    field_error = first_matching_label(_make_field_errors())
    entry = make_alias_entry()
    is_unknown_alias = isnull("make_code") & entry.isNull()
    resolved = commands.join(master.dealers, "dealer_code", "left").withColumns(
        {
            "make_error": coalesce(
                field_error, when(is_unknown_alias, SHORTHAND_UNKNOWN)
            ),
            "make_code": when(
                field_error.isNull(), coalesce("make_code", entry.make_code)
            ),
        }
    )
    is_known_make = isnotnull("make_name")
    return resolved.join(master.makes, "make_code", "left").withColumns(
        {
            "make_error": coalesce("make_error", when(~is_known_make, MAKE_UNKNOWN)),
            "make_code": when(is_known_make, col("make_code")),
        }
    )


def validate(
    commands: DataFrame, master: MasterData, check_callers: bool = True
) -> DataFrame:
    """Add each command's `outcome` (VALID, SKIPPED or FAILED) and its first `error_code`.

    Valid commands get their resolved `make_code`, and valid upserts their account's `ccid`. Disable
    `check_callers` for feeds that come from the acting dealer itself and don't identify a caller.
    """
    is_upsert = col("op") == "UPSERT"
    error_code = coalesce(
        party_error_code(),
        when(lit(check_callers) & ~is_entitled(), NOT_ENTITLED),
        "make_error",
        when(is_upsert, coalesce(*get_field_errors().values())),
    )
    # Drop the dealer's array columns before the account join, which may shuffle the rows.
    validated = resolve_makes(
        commands.withColumn("skip_reason", skip_reason()), master
    ).select(*commands.columns, "skip_reason", error_code.alias("fault"))
    active_accounts = master.accounts.where("is_active").select(*ACCOUNT_KEY, "ccid")
    account_error = when(is_upsert & isnull("ccid"), ACCOUNT_UNUSABLE)
    # `dcn` is the first join key because sorting is fastest with a high-cardinality leading column.
    return validated.join(active_accounts, ["dcn", "dealer_code"], "left").select(
        *commands.columns,
        "ccid",
        *_outcome_columns(col("skip_reason"), coalesce("fault", account_error)),
    )


def screen(
    commands: DataFrame,
    master: MasterData,
    settings: Settings,
    check_callers: bool = True,
) -> DataFrame:
    """Run `validate` if writes are enabled; otherwise reject every submitted command."""
    if settings.writes_enabled:
        return validate(commands, master, check_callers)
    error_code = coalesce(party_error_code(), lit(WRITES_DISABLED))
    null_ccid = lit(None).cast("string").alias("ccid")
    return commands.select("*", null_ccid, *_outcome_columns(skip_reason(), error_code))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the commands that passed validation, ready to be merged."""
    return validated.where(col("outcome") == "VALID").drop("outcome", "error_code")


def filter_admitted(validated: DataFrame, settings: Settings) -> DataFrame:
    """Return valid commands from `screen`. With writes off, `limit(0)` lets Spark prune the plan."""
    return (
        filter_valid(validated)
        if settings.writes_enabled
        else filter_valid(validated).limit(0)
    )


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the commands that were skipped or failed validation."""
    return validated.where(col("outcome") != "VALID")


def quarantine(raw_commands: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the deduplicated invalid commands in raw form, with their outcome and error code."""
    errors = filter_invalid(validated).select("seq", "outcome", "error_code")
    return raw_commands.join(errors, "seq").distinct()


def status_code() -> Column:
    """Return the HTTP status for a command's final `outcome`, or null if it was never submitted."""
    outcome = col("outcome")
    success_status = when(col("op") == "UPSERT", 200).otherwise(204)
    failure_status = when(
        col("error_code").isin(*_FORBIDDEN_ERROR_CODES), 403
    ).otherwise(400)
    return when(outcome == "OK", success_status).when(
        outcome == "FAILED", failure_status
    )


def _make_field_errors() -> dict[str, Column]:
    has_make = isnotnull("make_code")
    has_alias = isnotnull("dealer_make_code")
    return {
        MAKE_MISSING: ~has_make & ~has_alias,
        "MAKE_AMBIGUOUS": has_make & has_alias,
    }


def _outcome_columns(skip_code: Column, failure_code: Column) -> list[Column]:
    outcome = when(skip_code.isNotNull(), "SKIPPED").when(
        failure_code.isNotNull(), "FAILED"
    )
    return [
        outcome.otherwise("VALID").alias("outcome"),
        coalesce(skip_code, failure_code).alias("error_code"),
    ]
