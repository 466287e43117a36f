"""Preflight reports that show validation errors and expected effects before anything is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from fleetdeed.functions.fields import can_create_record, get_field_errors
from fleetdeed.functions.records import change_kind, is_pending_transfer, is_owner
from fleetdeed.functions.text import (
    concat_matching_labels,
    first_matching_label,
    null_to_blank,
)
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.owners import with_competing_claim_count
from fleetdeed.operators.validation import is_entitled, resolve_makes, make_alias_entry
from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, NEW_RECORD_FIELDS, RECORD_KEY


def find_invalid_fields(upserts: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per upsert and invalid field, unlike validation, which stops at the first."""
    field_checks = [
        struct(
            lit(name).alias("field_name"),
            col(name).alias("field_value"),
            error_code.alias("error_code"),
        )
        for name, error_code in get_field_errors().items()
    ]
    check_results = resolve_makes(upserts, master).select(
        "seq", inline(array(*field_checks))
    )
    return check_results.where(isnotnull("error_code"))


def find_unauthorized_callers(commands: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return the caller and dealer pairs for which commands were sent without authorization."""
    caller_stats = commands.groupBy("principal", "dealer_code").agg(
        count("*").alias("command_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return (
        caller_stats.join(dealers.withColumn("known", lit(True)), "dealer_code", "left")
        .where(~is_entitled())
        .select(
            null_to_blank("principal").alias("principal"),
            "dealer_code",
            isnotnull("known").alias("dealer_known"),
            "command_count",
            "first_seq",
            "last_seq",
        )
    )


def find_invalid_accounts(upserts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts referenced by upserts that are unknown, inactive or missing a customer."""
    referenced_accounts = (
        upserts.where(isnotnull("dcn"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("command_count"),
            count_distinct("serial_number").alias("serial_count"),
            F.min("seq").alias("first_seq"),
        )
    )
    problem = first_matching_label(
        {
            "UNKNOWN": isnull("is_active"),
            "INACTIVE": ~col("is_active"),
            "NO_CUSTOMER": isnull("ccid"),
        }
    )
    return (
        referenced_accounts.join(accounts, ACCOUNT_KEY, "left")
        .withColumn("problem", problem)
        .where(isnotnull("problem"))
        .select(*ACCOUNT_KEY, "problem", "command_count", "serial_count", "first_seq")
    )


def find_incomplete_inserts(valid_upserts: DataFrame, records: DataFrame) -> DataFrame:
    """Return upserts that match no stored record and lack the fields required to create one."""
    complete_upserts = (
        valid_upserts.where(can_create_record())
        .groupBy(*RECORD_KEY)
        .agg(F.min("seq").alias("first_full_seq"))
    )
    incomplete = valid_upserts.where(~can_create_record()).join(
        records, RECORD_KEY, "left_anti"
    )
    has_prior_insert = coalesce(col("first_full_seq") < col("seq"), lit(False))
    return skew_join(incomplete, complete_upserts, RECORD_KEY, "left").select(
        "seq",
        concat_matching_labels(
            {name: isnull(name) for name in NEW_RECORD_FIELDS}
        ).alias("missing_fields"),
        has_prior_insert.alias("preceded_by_full_add"),
    )


def preview_claims(valid_upserts: DataFrame, registry: Registry) -> DataFrame:
    """Preview each upsert in isolation: its effect, competing claims and dealers to notify."""
    targets = registry.records.select(
        *RECORD_KEY,
        struct("ownership_type", "status", is_owner().alias("owning")).alias("target"),
    )
    rows = with_competing_claim_count(valid_upserts, registry.records).join(
        targets, RECORD_KEY, "left"
    )
    rows = skew_join(rows, _aggregate_machine_claims(registry), ASSET_KEY, "left")

    def is_competing_dealer(dealer: Column) -> Column:
        is_other_dealer = dealer.dealer_code != col("dealer_code")
        return is_other_dealer & ~dealer.sole_ccid.eqNullSafe(col("ccid"))

    target = col("target")
    is_owned = coalesce("ownership_type", target.ownership_type) == "OWNED"
    is_claim = is_owned & ~target.owning.eqNullSafe(True)
    notified_dealers = sort_array(
        F.filter("owning_dealers", is_competing_dealer).dealer_code
    )
    effect = (
        when(target.isNull() & ~can_create_record(), "INCOMPLETE")
        .when(
            isnotnull("waiting") & (is_claim | (target.status == "PENDING")), "BLOCKED"
        )
        .when(~is_owned, "COEXISTS")
        .when(col("rivals") == 0, "UNCONTESTED")
        .when(size(notified_dealers) == 0, "SAME_DEALER")
        .otherwise("CROSS_DEALER")
    )
    is_contested = col("effect").isin("SAME_DEALER", "CROSS_DEALER")
    is_cross_dealer = col("effect") == "CROSS_DEALER"
    return rows.withColumn("effect", effect).select(
        "seq",
        change_kind(target.status).alias("change_kind"),
        "effect",
        when(is_contested, col("rivals").cast("int")).otherwise(0).alias("rival_count"),
        concat_ws(",", when(is_cross_dealer, notified_dealers)).alias(
            "notified_dealers"
        ),
    )


def infer_make_aliases(
    commands: DataFrame, assets: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Infer the make for each dealer make code and compare it with the dealer's alias mapping.

    Each serial number that matches exactly one machine counts as one vote for that machine's make.
    """
    alias_key = ["dealer_code", "dealer_make_code"]
    unique_serials = (
        assets.groupBy("serial_number")
        .agg(count("*").alias("machines"), F.min("make_code").alias("make_code"))
        .where(col("machines") == 1)
    )
    usages = (
        commands.where(isnotnull("dealer_make_code"))
        .select(*alias_key, "serial_number")
        .distinct()
    )
    votes = (
        skew_join(usages, unique_serials, ["serial_number"])
        .groupBy(*alias_key, "make_code")
        .count()
    )
    inferred = votes.groupBy(*alias_key).agg(
        min_by("make_code", struct(-col("count"), "make_code")).alias("inferred_make"),
        F.max("count").alias("vote_count"),
        F.sum("count").alias("total_votes"),
    )
    mapped = make_alias_entry().make_code
    verdict = when(mapped.isNull(), "UNMAPPED").when(
        mapped == col("inferred_make"), "AGREES"
    )
    return inferred.join(dealers, "dealer_code", "left").select(
        *inferred.columns,
        mapped.alias("mapped_make"),
        verdict.otherwise("CONFLICTS").alias("verdict"),
    )


def _aggregate_machine_claims(registry: Registry) -> DataFrame:
    """Return each machine's pending transfer count and owning dealers, with the ccid if unique."""
    sole_ccid = when(F.min("ccid") == F.max("ccid"), F.min("ccid"))
    owning_dealers = (
        registry.records.where(is_owner())
        .groupBy(*ASSET_KEY, "dealer_code")
        .agg(sole_ccid.alias("sole_ccid"))
        .groupBy(*ASSET_KEY)
        .agg(collect_list(struct("dealer_code", "sole_ccid")).alias("owning_dealers"))
    )
    pending_counts = (
        registry.requests.where(is_pending_transfer()).groupBy(*ASSET_KEY).count()
    )
    return owning_dealers.join(
        pending_counts.withColumnRenamed("count", "waiting"), ASSET_KEY, "full"
    )
