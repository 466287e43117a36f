"""Test prefix hashes against direct string comparison."""

from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st

from fleetdeed.llm.fingerprints import PrefixHashes, compare_spans, fingerprint_texts
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, frame
from tests.support import collect_rows, collect_sorted_tuples

PROBES_SCHEMA = "place int, left_id long, left_start int, right_id long, right_start int, length int"
texts = st.text("ab\0🚜", max_size=12)


@given(texts, texts, st.data())
def test_prefix_hashes_match_direct_string_comparison(left, right, data):
    i, j = (data.draw(st.integers(0, len(text))) for text in (left, right))
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    assert left_hashes.common_extension(i, right_hashes, j) == len(
        commonprefix([left[i:], right[j:]])
    )
    assert (left_hashes.fingerprint() == right_hashes.fingerprint()) == (left == right)
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    assert left_hashes.common_ends(right_hashes) == (prefix_len, suffix_len)


def test_thue_morse_words_do_not_collide():
    word, complement = (
        "".join(alphabet[n.bit_count() % 2] for n in range(4096))
        for alphabet in ("ab", "ba")
    )
    assert PrefixHashes(word).fingerprint() != PrefixHashes(complement).fingerprint()


def test_compares_text_columns_within_a_row(spark):
    edited = LONG_TEXT[:1000] + "#" + LONG_TEXT[1001:]
    pairs = [(text, text or None) for text in EDGE_CASE_TEXTS] * 2
    pairs += [(LONG_TEXT, edited), ("🚜bcd", "🚜b"), ("abc", None)]
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    schema = "place int, text string, old string"
    result = fingerprint_texts(frame(spark, rows, schema, "result", "n_chars"), ["old"])

    actual = collect_rows(result.orderBy("place"))
    expected_similarities = [1] * 2 * len(EDGE_CASE_TEXTS) + [
        (len(edited) - 1) / len(edited),
        0.5,
        0,
    ]
    assert [row["old_likeness"] for row in actual] == expected_similarities
    for row in actual:
        assert row["n_chars"] == len(row["text"] or "") and row["result"] == "result"
        assert (row["fingerprint"] == row["old_fingerprint"]) == (
            row["old_likeness"] == 1
        )
    assert collect_rows(fingerprint_texts(frame(spark, []))) == []


def test_compares_spans_across_documents(spark):
    docs = [
        (1, "banana🚜"),
        (1, "banana🚜"),
        (2, "ananas"),
        (3, None),
        (4, LONG_TEXT),
        (None, "x"),
    ]
    cases = {
        (1, 1, 2, 0, 5): (True, 5),
        (1, 1, 2, 0, 6): (False, 5),
        (1, 1, 1, 3, 3): (True, 3),
        (2, 0, 2, 0, 7): (False, 6),
        (3, 0, 1, 7, 0): (True, 0),
        (4, 9, 4, 9, 99): (True, len(LONG_TEXT) - 9),
        (1, 8, 2, 0, 0): (None, None),
        (1, -1, 2, 0, 1): (None, None),
        (1, 0, 9, 0, 1): (None, None),
        (None, 0, 1, None, 1): (None, None),
    }
    probes = frame(
        spark,
        [(index, *probe) for index, probe in enumerate(cases)],
        PROBES_SCHEMA,
        "left",
    )
    result = compare_spans(frame(spark, docs), probes)
    assert collect_sorted_tuples(
        result, "place", "spans_equal", "common_extension", "left"
    ) == [(index, *expected, "left") for index, expected in enumerate(cases.values())]
