"""Jobs that validate, export and preview the command feed without applying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from fleetdeed.operators import anomalies, churn, commands, preflight, validation
from fleetdeed.schemas import NEW_RECORD_FIELDS, RECORD_KEY
from fleetdeed.settings import READ_ONLY, Settings
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.tables import Tables


def normalize_commands(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Deduplicate and normalize commands, adding the acting dealer and a tracking ID.

    Fails if a command has no dealer after the settings are applied. `validate_commands`
    quarantines such commands instead.
    """
    error_message = format_string(
        "PARTY_REQUIRED: command %d has no acting dealer", "seq"
    )
    dealer_code = coalesce("dealer_code", raise_error(error_message))
    return _load_commands(Tables(spark, data_dir), settings).withColumn(
        "dealer_code", dealer_code
    )


def validate_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Write valid commands, quarantine the rest in raw form, and return each one's first error."""
    tables = Tables(spark, data_dir)
    validated = materialize(
        validation.validate(_load_commands(tables, settings), tables.master())
    )
    ResultFolder(spark, output_dir).store_all(
        {
            "Valid Commands": validation.filter_valid(validated),
            "Quarantine": validation.quarantine(tables["commands"], validated),
        }
    )
    return validated.select("seq", "outcome", "error_code")


def export_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Write submittable commands as sparse JSON Lines partitioned by route, and read them back."""
    feed = _load_commands(Tables(spark, data_dir), settings)
    request_bodies = commands.build_request_bodies(
        feed.where(validation.skip_reason().isNull())
    )
    stored = ResultFolder(spark, output_dir).store(
        "Change Feed", request_bodies, "json", per="route"
    )
    return commands.serialize_request_bodies(stored)


def validate_fields(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Return all malformed fields of each upsert, so the sender can fix them in one pass."""
    tables = Tables(spark, data_dir)
    return preflight.find_invalid_fields(
        _load_upserts(tables, settings), tables.master()
    )


def resolve_make(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Resolve each command's manufacturer from its make code or its dealer's make alias."""
    tables = Tables(spark, data_dir)
    resolved = validation.resolve_makes(
        _load_commands(tables, settings), tables.master()
    )
    return resolved.select(
        "seq", "make_code", "make_name", col("make_error").alias("error_code")
    )


def check_entitlement(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Find callers that send commands on behalf of dealers who have not authorized them."""
    tables = Tables(spark, data_dir)
    return preflight.find_unauthorized_callers(
        _load_commands(tables, settings), tables["dealers"]
    )


def check_dcn(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Find accounts to create, reopen or link to a customer before their upserts can succeed."""
    tables = Tables(spark, data_dir)
    return preflight.find_invalid_accounts(
        _load_upserts(tables, settings), tables["dealer_customers"]
    )


def check_new_record(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Find upserts that would insert a record but are missing its type, model or year."""
    tables = Tables(spark, data_dir)
    upserts = _load_valid_upserts(tables, settings).select(
        "seq", *RECORD_KEY, *NEW_RECORD_FIELDS
    )
    return preflight.find_incomplete_inserts(
        materialize(upserts), tables["ownership_records"]
    )


def claim_preview(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Preview each upsert in isolation, including which dealers would get a transfer request."""
    tables = Tables(spark, data_dir)
    return preflight.preview_claims(
        _load_valid_upserts(tables, settings), tables.registry()
    )


def infer_dealer_makes(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Infer dealers' make aliases from usage, to populate and validate their mappings."""
    tables = Tables(spark, data_dir)
    return preflight.infer_make_aliases(
        _load_commands(tables, settings), tables["assets"], tables["dealers"]
    )


def unusual_claims(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Rank callers and machines by how anomalous their claims, expires and rejections are."""
    tables = Tables(spark, data_dir)
    resolved = validation.resolve_makes(
        _load_commands(tables, settings), tables.master()
    )
    return anomalies.rank_anomalies(resolved, tables.registry())


def write_loops(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Detect when a caller was in a write loop on one machine, so it can be stopped or fixed."""
    tables = Tables(spark, data_dir)
    normalized = commands.normalize(
        commands.deduplicate_deliveries(tables["command_deliveries"]), settings
    )
    return churn.detect_write_loops(
        validation.resolve_makes(normalized, tables.master())
    )


def contested_machines(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Find machines that customers repeatedly claim from each other, for manual resolution."""
    tables = Tables(spark, data_dir)
    upserts = commands.filter_by_op(
        commands.deduplicate_deliveries(tables["command_deliveries"]), "UPSERT"
    )
    validated = validation.validate(
        commands.normalize(upserts, settings), tables.master()
    )
    return churn.find_contested_machines(validation.filter_valid(validated))


def _load_commands(tables: Tables, settings: Settings) -> DataFrame:
    return commands.normalize(tables["commands"], settings)


def _load_upserts(tables: Tables, settings: Settings) -> DataFrame:
    return commands.normalize(
        commands.filter_by_op(tables["commands"], "UPSERT"), settings
    )


def _load_valid_upserts(tables: Tables, settings: Settings) -> DataFrame:
    return validation.filter_valid(
        validation.validate(_load_upserts(tables, settings), tables.master())
    )
