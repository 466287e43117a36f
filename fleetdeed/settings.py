"""Per-run settings configured by the registry operator."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from fleetdeed.functions.text import blank_to_null

HOME_DEALER = "D000"


class WritesDisabledError(PermissionError):
    """Raised when a load that requires writes is started with writes disabled."""


@dataclass(frozen=True)
class Settings:
    """Configuration for running searches and commands.

    Attributes:
        writes_enabled: Whether commands may modify the registry. If false, every command is
            rejected, since even a single claim can send a transfer request to another dealer.
        forced_dealer: Dealer code that overrides the dealer on every row.
        default_dealer: Dealer code used for rows that don't specify one.
        segment_rows: Maximum number of commands a single task replays for one asset.
    """

    writes_enabled: bool = False
    forced_dealer: str | None = None
    default_dealer: str | None = HOME_DEALER
    segment_rows: int = 250_000

    def __post_init__(self) -> None:
        if self.segment_rows < 1:
            raise ValueError("segment_rows must be at least 1")

    def require_writes(self) -> None:
        """Raise if writes are disabled, so a load doesn't mark rejected commands as processed."""
        if not self.writes_enabled:
            raise WritesDisabledError(
                "Loading commands needs Settings(writes_enabled=True)."
            )

    def acting_dealer(self, party_number: Column | str) -> Column:
        """Return the first non-blank of the forced, row-level and default dealer, or null."""
        candidates = lit(self.forced_dealer), party_number, lit(self.default_dealer)
        return coalesce(*map(blank_to_null, candidates))


READ_ONLY = Settings()
WRITING = Settings(writes_enabled=True)
