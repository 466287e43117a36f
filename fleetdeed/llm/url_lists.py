"""Judging each capture by the block and allow lists as they stood when it was fetched.

Lists change: a domain is listed, cleared and listed again. Their dated entries become validity
intervals, and an as-of join finds the interval that each capture falls in. Only built-in
expressions are used.

An entry has these columns:

- `list_name`: lists keep separate histories; null is the list ''.
- `kind` and `pattern`: a `domain` with its subdomains, a `path` on one host with everything under
  it, or one exact `url`.
- `action`: `block`, `allow`, or `remove`, which ends the pattern's listing.
- `effective_at`: when it starts to hold; null for always.
- `expires_at`: when it lapses unless a later entry replaces it first; null for never.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    inline,
    least,
    length,
    lit,
    nullif,
    sequence,
    size,
    struct,
    transform,
    when,
)

from fleetdeed.llm.frames import restore_columns, stash_columns
from fleetdeed.llm.urls import host_labels, path_segments, query_string
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import first_per_key, running
from fleetdeed.sources.scratch import materialize

# Both in rising order of precedence.
PATTERN_KINDS = ["domain", "path", "url"]
ACTIONS = ["remove", "allow", "block"]

_HISTORY_KEY = ["kind", "pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Each listing of a pattern, from `valid_from` up to but excluding `valid_to`.

    A null bound is open. The intervals of one pattern on one list never overlap. Among entries of
    the same instant, block beats allow and allow beats remove; then the later expiry wins. Entries
    without a host, a known kind or a known action are ignored, and so are repeats.
    """
    pattern, kind = col("pattern"), col("kind")
    labels = host_labels(pattern)
    segments = path_segments(pattern)
    spelling = (
        when(kind == "domain", array_join(labels, "."))
        .when(kind == "path", _build_address(labels, segments))
        .when(kind == "url", _build_address(labels, segments, query_string(pattern)))
    )
    usable = entries.where(
        kind.isin(PATTERN_KINDS) & col("action").isin(ACTIONS) & (size(labels) > 0)
    )
    events = first_per_key(
        usable.select(
            "kind",
            spelling.alias("pattern"),
            coalesce("list_name", lit("")).alias("list_name"),
            "action",
            col("effective_at").cast("timestamp").alias("valid_from"),
            col("expires_at").cast("timestamp"),
        ),
        [*_HISTORY_KEY, "valid_from"],
        array_position(lit(ACTIONS), col("action")).desc(),
        desc_nulls_first("expires_at"),
    )
    # Going back in time, each event reads the date left by its successor, then leaves its own.
    steps = events.withColumn("leaves_date", explode(lit([False, True])))
    followed = running(
        steps,
        _HISTORY_KEY,
        [desc_nulls_last("valid_from"), "leaves_date"],
        replaced_at=(F.min, when(col("leaves_date"), col("valid_from"))),
    )
    return (
        followed.where(~col("leaves_date") & (col("action") != "remove"))
        .withColumn("valid_to", least("replaced_at", "expires_at"))
        .where(coalesce(col("valid_from") < col("valid_to"), lit(True)))
        .select(*_HISTORY_KEY, "action", "valid_from", "valid_to")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to captures (`url`, `fetched_at`) whether they were `blocked`, and by which listing.

    Of the listings that held at the time, the most specific decides: a URL, else the longest path,
    else the longest domain. If lists disagree on it, block wins; then the first list by name. It
    is given as `list_name`, `kind`, `pattern`, `action`, `valid_from` and `valid_to`, which
    replace columns of those names. Without one they are null and the capture isn't blocked.

    Every row comes back, repeats included. A null or empty URL matches nothing. A capture without
    a time counts as older than every date, so only entries without an `effective_at` apply to it.
    The captures are read once and stored, so a time such as `current_timestamp()` is fixed once.
    """
    intervals = materialize(build_validity_intervals(entries))
    capture = struct("url", col("fetched_at").cast("timestamp").alias("fetched_at"))
    rows = materialize(stash_columns(captures, capture=capture))

    patterns = _explode_candidate_patterns(rows.select("capture").distinct(), intervals)
    probes = skew_join(
        patterns, intervals.select(*_HISTORY_KEY).distinct(), ["kind", "pattern"]
    )
    deciding = first_per_key(
        _as_of_join(probes, intervals),
        ["capture"],
        array_position(lit(PATTERN_KINDS), col("kind")).desc(),
        length("pattern").desc(),
        col("action") != "block",
        "list_name",
    )
    listing = ["list_name", "kind", "pattern", "action", "valid_from", "valid_to"]
    return restore_columns(
        skew_join(rows, deciding, ["capture"], "left"),
        blocked=col("action").eqNullSafe("block"),
        **{name: col(name) for name in listing},
    )


def _build_address(
    labels: Column, segments: Column, query: Column | None = None
) -> Column:
    address = concat_ws("/", array_join(labels, "."), segments)
    return address if query is None else concat_ws("?", address, nullif(query, lit("")))


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each `kind` and `pattern` that would cover a capture, down to the deepest that is listed."""
    most_labels, most_segments = intervals.agg(
        F.max(size(host_labels(col("pattern")))),
        F.max(size(path_segments(col("pattern")))),
    ).first()
    url = col("capture.url")
    labels = col("labels")
    segments = col("segments")

    def covering(kind: str, pattern: Column) -> Column:
        return struct(lit(kind).alias("kind"), pattern.alias("pattern"))

    domains = transform(
        sequence(lit(1), least(size(labels), lit(most_labels or 1))),
        lambda depth: covering(
            "domain", array_join(F.slice(labels, -depth, depth), ".")
        ),
    )
    paths = transform(
        sequence(lit(0), least(size(segments), lit(most_segments or 0))),
        lambda depth: covering(
            "path", _build_address(labels, F.slice(segments, 1, depth))
        ),
    )
    exact = array(covering("url", _build_address(labels, segments, query_string(url))))
    return (
        captures.withColumns(
            {"labels": host_labels(url), "segments": path_segments(url)}
        )
        .where(size(labels) > 0)
        .select("capture", inline(concat(domains, paths, exact)))
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The probes that fall in an interval of their history, each with that interval.

    Both are merged in time order and the latest interval is carried forward. A busy host is thus
    spread over many tasks, and its captures are never paired with all of its intervals.
    """
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    timeline = intervals.select(
        *_HISTORY_KEY, interval, col("valid_from").alias("at")
    ).unionByName(
        probes.withColumn("at", col("capture.fetched_at")), allowMissingColumns=True
    )
    merged = running(
        timeline, _HISTORY_KEY, ["at", "capture"], latest=(F.max, col("interval"))
    )
    return (
        merged.where(col("capture").isNotNull() & col("latest").isNotNull())
        .where(coalesce(col("at") < col("latest.valid_to"), lit(True)))
        .select("capture", *_HISTORY_KEY, "latest.*")
    )
