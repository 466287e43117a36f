"""Test point-in-time matching of captures against URL lists. Hosts and lists are synthetic."""

from random import Random

from pyspark.sql.functions import current_timestamp

from fleetdeed.llm.url_lists import (
    ACTIONS,
    PATTERN_KINDS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpus import frame, plan_text
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_rows,
    collect_sorted_tuples,
)

ENTRIES_SCHEMA = """list_name string, kind string, pattern string, action string,
    effective_at timestamp, expires_at timestamp"""
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset: int | None):
    return None if offset is None else make_timestamp(days=offset)


def make_entries(spark, *rows):
    return frame(
        spark, [(*row[:4], day(row[4]), day(row[5])) for row in rows], ENTRIES_SCHEMA
    )


def test_builds_non_overlapping_validity_intervals(spark):
    history = make_entries(
        spark,
        ("spam", "domain", "Bad.Example.", "block", None, None),
        ("spam", "domain", "bad.example", "remove", 2, None),
        ("spam", "domain", "https://bad.example/x", "block", 4, 6),
        ("spam", "domain", "bad.example", "allow", 4, None),
        ("spam", "domain", "bad.example", "block", 8, 20),
        ("spam", "domain", "bad.example", "block", 8, 20),
        ("spam", "domain", "bad.example", "allow", 9, None),
        ("spam", "domain", None, "block", 1, None),
        ("spam", None, "bad.example", "block", 1, None),
        ("spam", "domain", "bad.example", None, 1, None),
        ("spam", "domain", "brief.example", "block", 5, 5),
    )
    assert collect_sorted_tuples(
        build_validity_intervals(history), "valid_from", "valid_to", "action"
    ) == [
        (None, day(2), "block"),
        (day(4), day(6), "block"),
        (day(8), day(9), "block"),
        (day(9), None, "allow"),
    ]


def test_edge_case_captures_match_most_specific_entry_at_fetch_time(spark):
    history = make_entries(
        spark,
        ("spam", "domain", "bad.example", "block", 1, 9),
        (None, "path", "www.bad.example/ok/", "allow", 3, None),
        ("court", "url", "www.bad.example/ok/a?b=1", "block", None, None),
    )
    cases = [
        ("http://bad.example", 0, None),
        ("http://bad.example", 1, "bad.example"),
        ("http://bad.example", 1, "bad.example"),
        ("http://bad.example", 9, None),
        ("http://bad.example", None, None),
        ("http://notbad.example/bad.example", 5, None),
        ("http://bad.example@good.example/", 5, None),
        (" HTTPS://me@WWW.Bad.Example.:8080//ok/b#top", 5, "www.bad.example/ok"),
        ("http://www.bad.example/ok/b", 2, "bad.example"),
        ("http://www.bad.example/okay", 5, "bad.example"),
        ("http://www.bad.example/ok/a?b=1", None, "www.bad.example/ok/a?b=1"),
        ("http://" + "a." * 20_000 + "bad.example" + "/ok" * 20_000, 5, "bad.example"),
        ("", 5, None),
        (None, None, None),
    ]
    rows = [
        (page_id, url, day(fetch_day))
        for page_id, (url, fetch_day, _) in enumerate(cases)
    ]
    flagged_df = flag_blocked_captures(
        frame(spark, rows, CAPTURES_SCHEMA, "row", "capture", "Blocked"), history
    )
    assert collect_sorted_tuples(
        flagged_df, "page_id", "pattern", "blocked", "row", "capture"
    ) == [
        (
            page_id,
            pattern,
            pattern not in (None, "www.bad.example/ok"),
            "row",
            "capture",
        )
        for page_id, (_, _, pattern) in enumerate(cases)
    ]
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian")
        if operator in plan_text(flagged_df)
    ]


def test_random_histories_match_sequential_replay(spark, scattered):
    rng = Random(4)
    urls_by_pattern = {
        ("domain", "a.example"): {"a.example", "w.a.example/p", "w.a.example/p/q"},
        ("domain", "w.a.example"): {"w.a.example/p", "w.a.example/p/q"},
        ("path", "w.a.example/p"): {"w.a.example/p", "w.a.example/p/q"},
        ("url", "w.a.example/p"): {"w.a.example/p"},
    }
    history = [
        (
            rng.choice("xy"),
            *rng.choice([*urls_by_pattern]),
            rng.choice(ACTIONS),
            start,
            start + duration,
        )
        for start, duration in (
            (rng.randrange(60), rng.choice([2, 5, 99])) for _ in range(120)
        )
    ]
    urls = ["b.example", *sorted(urls_by_pattern["domain", "a.example"])]
    captures = [
        (page_id, rng.choice(urls), rng.randrange(70)) for page_id in range(400)
    ]

    def build_expected_row(page_id: int, url: str, fetch_day: int) -> dict:
        state = {}
        for entry in sorted(history, key=lambda e: (e[4], ACTIONS.index(e[3]), e[5])):
            if entry[4] <= fetch_day and url in urls_by_pattern[entry[1:3]]:
                state[entry[:3]] = entry
        active = [
            entry[:4]
            for entry in state.values()
            if entry[3] != "remove" and fetch_day < entry[5]
        ]
        active.sort(
            key=lambda e: (
                -PATTERN_KINDS.index(e[1]),
                -len(e[2]),
                e[3] != "block",
                e[0],
            )
        )
        return dict(zip(columns, (page_id, *next(iter(active), [None] * 4))))

    columns = "page_id", "list_name", "kind", "pattern", "action"
    captures_df = frame(
        spark,
        [(page_id, url, day(fetch_day)) for page_id, url, fetch_day in captures],
        CAPTURES_SCHEMA,
    )
    flagged_df = flag_blocked_captures(
        captures_df, make_entries(spark, *history)
    ).select(*columns)
    assert_same_rows(flagged_df, [build_expected_row(*capture) for capture in captures])


def test_empty_tables(spark):
    captures_df = frame(spark, [(1, "http://a.example", day(1))], CAPTURES_SCHEMA)
    assert collect_sorted_tuples(
        flag_blocked_captures(captures_df, make_entries(spark)), "blocked"
    ) == [(False,)]
    history = make_entries(spark, ("x", "domain", "a.example", "block", None, None))
    assert (
        collect_rows(flag_blocked_captures(frame(spark, [], CAPTURES_SCHEMA), history))
        == []
    )


def test_equivalent_urls_are_flagged_consistently_at_current_timestamp(spark):
    history = make_entries(
        spark,
        ("spam", "path", "a.example/x/../%61ds", "block", 1, None),
        ("spam", "domain", "bad.example", "block", 1, None),
        ("spam", "url", "a.example/a%2fb?q=%7e", "block", 1, None),
        ("spam", "domain", "bücher.example", "block", 1, None),
    )
    blocked = [
        "/%61ds/x",
        "/./ads/x",
        "/ok/../ads/x",
        "/../%2e%2E/ads",
        "/ads//../x",
        "/a%2Fb?q=~",
    ]
    allowed = [
        "/ads/../ok",
        "/%2561ds",
        "/ads%2Fx",
        "/a/b?q=~",
        "/%",
        "/.../ads",
        "/%zz%6",
    ]
    expected = {
        f"http://a.example{path}": path in blocked for path in blocked + allowed
    }
    expected |= {"http://b%41d%2Eexample": True, "http://BÜCHER.example": True}
    expected |= {"http://xn--bcher-kva.example": False}
    captures_df = frame(spark, [(url,) for url in expected], "url string")
    flagged_df = flag_blocked_captures(
        captures_df.withColumn("fetched_at", current_timestamp()), history
    )
    assert dict(collect_sorted_tuples(flagged_df, "url", "blocked")) == expected
