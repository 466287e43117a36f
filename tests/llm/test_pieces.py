"""Tests for tokenizer parity with sentencepiece and bounded buffering in streaming Viterbi."""

import os
import struct
from itertools import cycle, islice, product
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetdeed.llm.jobs import PIECE_MODEL
from fleetdeed.llm.pieces import PieceTokenizer, decode_ids, encode_texts
from fleetdeed.llm.viterbi import StreamingViterbi
from tests.llm.corpus import DOCS_SCHEMA, frame, edge_case_documents
from tests.support import collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def both(model_file):
    return load_tokenizers(Path(model_file).read_bytes())


def load_tokenizers(model: bytes) -> tuple[PieceTokenizer, SentencePieceProcessor]:
    return PieceTokenizer(model), SentencePieceProcessor(model_proto=model)


def make_synthetic_model(model_type: int, seed: int, spans_words: bool) -> bytes:
    """Build a serialized model with random pieces of a, b and spaces, and no byte fallback."""
    rng = Random(seed)

    def encode_field(number: int, value: bytes) -> bytes:
        return bytes([number << 3 | 2, len(value)]) + value

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    texts = ["a", "b", "▁", *(t for t in ngrams if rng.random() < 0.6)]
    texts = [text for text in texts if spans_words or "▁" not in text[1:]]
    pieces = b"".join(encode_piece(text, -rng.uniform(1, 9)) for text in texts)
    return (
        encode_piece("<unk>", 0, piece_type=2)
        + pieces
        + encode_field(2, bytes([0x18, model_type]))
    )


def random_texts(parts: list[str], count: int = 400) -> list[str]:
    """Generate texts with enough long words that most go through the batched search."""
    rng = Random(1)
    return [
        "".join(rng.choices(parts + [" "] * (n % 2), k=n % 90)) for n in range(count)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁") | st.just(" "))
    )
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(both, texts):
    tokenizer, reference = both
    encoded = tokenizer.encode(texts).to_pylist()
    assert encoded == [reference.encode(text) for text in texts]
    assert list(map(tokenizer.decode, encoded)) == texts


def test_long_words_and_repeated_characters_match_sentencepiece(both):
    tokenizer, reference = both
    texts = random_texts(["a", "the", "=", "-", "ing", "🚜", "é", "\r\n", "1"])
    texts += [" " * 333, "=" * 5000, "a▁b", "日本語" * 300]
    assert tokenizer.encode(texts).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("seed, spans_words", [(1, False), (2, True), (3, True)])
def test_synthetic_bpe_and_unigram_models_match_sentencepiece(seed, spans_words):
    texts = random_texts(["a", "b", "a", "b", "ab", "aab", "?"])
    tokenizer, reference = load_tokenizers(make_synthetic_model(2, seed, spans_words))
    assert tokenizer.encode(texts).to_pylist() == reference.encode(texts)

    # Paths with the same pieces in a different order tie, so compare scores instead of ids.
    tokenizer, reference = load_tokenizers(make_synthetic_model(1, seed, spans_words))
    for actual, expected in zip(
        tokenizer.encode(texts).to_pylist(), reference.encode(texts)
    ):
        assert reference.decode(actual) == reference.decode(expected)
        scores = (sum(map(reference.get_score, ids)) for ids in (actual, expected))
        assert next(scores) == pytest.approx(next(scores))


def test_streaming_viterbi_has_bounded_lag_on_infinite_input():
    viterbi = StreamingViterbi({"a": -3, "b": -3, "ab": -4, "aba": -4.5}, is_bpe=False)
    chars_read = 0

    def stream_code_points():
        nonlocal chars_read
        for chars_read, character in enumerate(cycle("abaab"), 1):
            yield ord(character)

    assert (
        max(
            chars_read - position
            for position, _ in islice(viterbi.follow(stream_code_points()), 1000)
        )
        <= 9
    )


def test_edge_case_rows_round_trip(spark, model_file, both):
    rows = edge_case_documents()
    encoded = encode_texts(frame(spark, rows, DOCS_SCHEMA, "result", "ids"), model_file)
    decoded = collect_rows(
        decode_ids(encoded.withColumnRenamed("text", "original"), model_file)
    )
    assert len(decoded) == len(rows)
    for row in decoded:
        assert row["text"] == (row["original"] or "") and row["round_trip"]
        assert row["ids"] == both[1].encode(row["text"]) and row["n_ids"] == len(
            row["ids"]
        )
        assert row["result"] == "result"
    assert collect_rows(encode_texts(frame(spark, []), model_file)) == []


def test_decodes_null_special_and_invalid_ids(spark, model_file, both):
    hello_ids = both[1].encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [both[1].piece_to_id("<0xC3>")],
    ]
    df = frame(spark, list(enumerate(id_lists)), "place int, ids array<int>")
    texts = [
        text
        for _, text in collect_sorted_tuples(
            decode_ids(df, model_file), "place", "text"
        )
    ]
    assert texts == [None, "", "Hello", "Hello" + " ⁇ " * 3, "�"]
