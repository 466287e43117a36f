"""Error codes for requests rejected by a remote registry. Other errors use descriptive names."""

MAKE_MISSING = "400.202"
DCN_MISSING = "400.204"
SHORTHAND_UNKNOWN = "400.208"
MAKE_UNKNOWN = "400.209"
ACCOUNT_UNUSABLE = "400.210"
YEAR_INVALID = "400.216"
TRANSFER_PENDING = "400.218"
NOT_ENTITLED = "403.113"
WRITES_DISABLED = "writes_disabled"
