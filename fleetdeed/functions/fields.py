"""Field validation rules for add/update commands."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, length, when

from fleetdeed.error_codes import YEAR_INVALID
from fleetdeed.schemas import NEW_RECORD_FIELDS

# Valid ownership relationships between a customer and a machine.
OWNERSHIP_TYPES = ("OWNED", "RENTAL", "LEASED", "SOLD", "INVENTORY", "UNKNOWN")

# Maximum length of each free-text field, in code points.
MAX_LENGTHS = {
    "model": 65,
    "product_family_code": 50,
    "product_family_name": 50,
    "base_asset_name": 60,
    "custom_asset_name": 60,
}

# Strict makes require three alphanumerics followed by five digits; others only check the length.
STRICT_SERIAL_PATTERN = r"\A[A-Za-z0-9]{3}[0-9]{5}\z"
SERIAL_LENGTH_RANGE = (4, 50)

YEAR_PATTERN = r"\A[0-9]{4}\z"


def get_field_errors() -> dict[str, Column]:
    """Return each field's error code (null if valid or not supplied), in order of precedence.

    The make's `strict_serial` column selects the serial number rule. If null, the check is skipped.
    """
    serial = col("serial_number")
    is_strict = col("strict_serial")
    is_valid_serial = when(is_strict, serial.rlike(STRICT_SERIAL_PATTERN)).when(
        ~is_strict, length(serial).between(*SERIAL_LENGTH_RANGE)
    )
    return {
        "serial_number": when(~is_valid_serial, "BAD_SERIAL"),
        "ownership_type": when(
            ~col("ownership_type").isin(*OWNERSHIP_TYPES), "BAD_TYPE"
        ),
        "model_year": when(~col("model_year").rlike(YEAR_PATTERN), YEAR_INVALID),
        **{
            name: when(length(name) > limit, "TOO_LONG")
            for name, limit in MAX_LENGTHS.items()
        },
    }


def can_create_record() -> Column:
    """Check whether a command supplies all fields required for a new record."""
    return reduce(and_, map(isnotnull, NEW_RECORD_FIELDS))


def parse_model_year() -> Column:
    """Cast `model_year` to an integer, or null if it is malformed or the placeholder 0000."""
    year = col("model_year")
    return when(year.rlike(YEAR_PATTERN) & (year != "0000"), year.try_cast("int"))
