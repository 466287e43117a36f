"""Tests for reply parsing, using synthetic bodies and hand-written expected results."""

import json
from unittest.mock import Mock

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, repeat

from fleetdeed.operators import replies
from fleetdeed.sources.reply_bodies import _Parser
from tests.support import table, collect_sorted_tuples
from tests.work import QueryProfile

ONE = '[{"metadata":{"serialNumber":"S1"}}]'


def make_responses(spark, *bodies: str | None, **overrides):
    defaults = {
        "route": "search",
        "status_code": 200,
        "run_no": 1,
        "serial_number": "S1",
    }
    rows = [
        {"reply_id": n, "call_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    return table(spark, "responses", [defaults | overrides | row for row in rows])


def values(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted_tuples(df, "reply_id", *columns)]


def test_classifies_reply_shapes(spark):
    expected_shapes = {
        f'{{"data":{{"ownershipRecords":{ONE}}},"ownershipRecords":[]}}': (
            "enveloped",
            1,
        ),
        ' {"data":{"ownershipRecords":7} ,\n"ownership\\u0052ecords" : [ null, 1 ] } ': (
            "bare",
            2,
        ),
        f'{{"x":1,"x":2,"ownershipRecords":{ONE},"ownershipRecords":[]}}': ("bare", 0),
        f'{{"data":{{"ownershipRecords":{ONE}}},"data":null}}': ("no_array", None),
        f'{{"OwnershipRecords":{ONE}}}': ("no_array", None),
        ONE: ("no_array", None),
        "null": ("no_array", None),
        f'{{"ownershipRecords":{ONE}}} and more': ("malformed", None),
        f'{{"ownershipRecords":{ONE}': ("malformed", None),
        '{"ownershipRecords":[1,]}': ("malformed", None),
        '{"ownershipRecords":[NaN]}': ("malformed", None),
        "502 bad gateway": ("malformed", None),
        "[" * 200_000: ("malformed", None),
        "": ("malformed", None),
        None: ("malformed", None),
    }
    parsed_df = replies.parse_search_replies(
        make_responses(spark, *expected_shapes)
    ).where("position <= 1")
    assert values(parsed_df, "shape", "record_count") == list(expected_shapes.values())


@given(
    st.lists(
        st.sampled_from([*'{}[],: 1"', '"data":', '"ownershipRecords":', "{}", "[]"])
    )
)
def test_json_validation_matches_stdlib_parser(fragments):
    text = "{" + "".join(fragments) + "}"
    try:
        json.loads(text)
    except ValueError:
        assert not _Parser().summary(text)[0]
    else:
        assert _Parser().summary(text)[0]


JSON_FRAGMENTS = st.lists(
    st.sampled_from([*"{}[],: 1", '"a"', '"a":', '{"a":', "{}", "[]", "[1"])
)
JSON_VALUES = st.recursive(
    st.none(),
    lambda children: st.lists(children) | st.dictionaries(st.text('"]'), children),
)


@given(JSON_FRAGMENTS | JSON_VALUES.map(json.dumps))
def test_value_skipping_matches_stdlib_parser(fragments):
    def consumes_full_text(parse) -> bool:
        try:
            return parse() == len(text)
        except ValueError:
            return False

    text = "".join(fragments).strip()
    expected = consumes_full_text(lambda: json.JSONDecoder().raw_decode(text)[1])
    assert consumes_full_text(lambda: _Parser()._end_of(text, 0)) == expected


def test_deep_nesting_does_not_drop_records(spark):
    nested_json = '{"x": [' * 30_000 + "1" + "]}" * 30_000
    association = f'{{"x":{nested_json},"dcnRelationStatus":{{"x":{nested_json},"code":"ACTIVE"}}}}'
    record = f'{{"metadata":{{"model":{nested_json},"serialNumber":"S1"}},'
    record += f'"ownership":{{"dealerAssociation":{association}}}}}'
    bodies = [
        f'{{"extra":{nested_json},"data":{{"ownershipRecords":{ONE},"extra":[{nested_json}]}}}}',
        f'{{"ownershipRecords":[{record},[{nested_json}]]}}',
        f'{{"ownershipRecords":{ONE},"extra":{nested_json.replace("1", "1,")}}}',
    ]
    flattened_df = replies.flatten_reply_records(make_responses(spark, *bodies))
    assert collect_sorted_tuples(
        flattened_df, "reply_id", "position", "serial_number", "model", "status"
    ) == [
        (0, 1, "S1", "", ""),
        (1, 1, "S1", "", "ACTIVE"),
        (1, 2, "", "", ""),
    ]


def test_each_record_is_decoded_once():
    parser = _Parser([["metadata", "serialNumber"]])
    parser._decode = Mock(wraps=parser._decode)
    rows = list(
        parser.records('{"ownershipRecords":[%s]}' % ",".join([ONE[1:-1]] * 100))
    )
    assert [row[-1] for row in rows] == ["S1"] * 100
    assert parser._decode.call_count == 1 + 100


def test_shuffles_only_records_from_duplicate_replies(spark, monkeypatch):
    monkeypatch.setattr(replies, "SMALL_LOG_BYTES", 0)
    unique_df = make_responses(
        spark, *['{"ownershipRecords":[%s]}' % ",".join(["{}"] * 100)] * 50
    )
    profile = QueryProfile(
        replies.flatten_reply_records(unique_df.union(unique_df.where("reply_id = 7")))
    )
    assert profile.rows_out == 5000 and profile.rows_shuffled() < 300


def test_preserves_literal_text_and_isolates_invalid_fields(spark):
    expected_models = {
        text: text for text in ("3.10", "2e3", "1.5e-7", "-0", "9" * 5000, "true")
    }
    expected_models |= {'" \\u00e9\\n{"': " é\n{", '"\\ud83d\\ude9c \\ud83d"': "🚜 �"}
    expected_models |= {
        "null": "",
        "[1]": "",
        '{"code":"x"}': "",
        '"old","model":"new"': "new",
    }
    body_template = '{{"ownershipRecords":[{{"metadata":{{"model":{},"makeInfo":3,"modelYear":2006}}}}]}}'
    flattened_df = replies.flatten_reply_records(
        make_responses(spark, *map(body_template.format, expected_models))
    )
    assert values(flattened_df, "model", "make_code", "model_year") == [
        (model, "", "2006") for model in expected_models.values()
    ]


def test_flattens_all_records_from_very_large_reply(spark):
    record = '{"metadata":{"serialNumber":"S1"},"notes":"%s"},' % ("x" * 2000)
    record_count = 67_000
    assert len(record) * record_count > 128 << 20
    repeated_records = repeat(lit(record), col("run_no") * record_count)
    body = concat(lit('{"ownershipRecords":['), repeated_records, lit("null]}"))
    flattened_df = replies.flatten_reply_records(
        make_responses(spark, "").repartition(1).withColumn("body", body)
    )
    counts_df = flattened_df.groupBy("serial_number").agg(count("*"), F.max("position"))
    assert sorted(counts_df.collect()) == [
        ("", 1, record_count + 1),
        ("S1", record_count, record_count),
    ]


def test_builds_envelopes_and_messages_for_errors(spark):
    expected_errors = {
        '{"error":{"code":"x","code":"400.217","description":"No"},"code":"outer"}': (
            "400.217",
            "No",
            "API 400: 400.217 No",
        ),
        '{"code":400,"description":"\\udc00"}': (
            None,
            "�",
            'API 400: {"code":400,"description":"\\udc00"}',
        ),
        "x" * 250: (None, "x" * 250, "API 400: " + "x" * 200),
        "": (None, None, "API 400: "),
    }
    responses_df = make_responses(spark, *expected_errors, status_code=400)
    result_df = replies.build_envelopes(responses_df).join(
        replies.build_messages(responses_df), "reply_id"
    )
    assert values(result_df, "error_code", "error_description", "message") == list(
        expected_errors.values()
    )


def test_builds_envelopes_and_messages_for_successful_writes(spark):
    bodies = (
        '{"data":{"status":"A","status":"PENDING"}}',
        '{"status":"ACTIVE"}',
        "done",
        None,
    )
    responses_df = make_responses(spark, *bodies, route="ownership", status_code=201)
    result_df = replies.build_envelopes(responses_df).join(
        replies.build_messages(responses_df), "reply_id"
    )
    assert values(result_df, "data_kind", "message") == [
        ("json", "OK (201) - PENDING"),
        ("json", "OK (201)"),
        ("text", "OK (201)"),
        ("none", "OK (201)"),
    ]


def test_distinguishes_failed_lookup_from_empty_result(spark):
    bodies = f'{{"ownershipRecords":{ONE}}}', '{"ownershipRecords":[]}', "{}"
    assert collect_sorted_tuples(
        replies.get_lookup_runs(make_responses(spark, *bodies)),
        "call_id",
        "outcome",
        "note",
    ) == [
        (0, "found", ""),
        (1, "empty", "NOT IN REGISTRY"),
        (2, "failed", "LOOKUP FAILED: unexpected response"),
    ]
