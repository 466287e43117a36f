"""Encode and decode SentencePiece token IDs using a unigram or BPE model file.

Texts are segmented by the streaming search in `viterbi`. The `sentencepiece` library is only used
to apply the model's normalisation rules. The resulting IDs match the library's own output.
"""

import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from fleetdeed.llm.frames import (
    split_by_bytes,
    broadcast_with_worker_cache,
    apply_per_row,
    limit_arrow_batch_size,
    whole_text,
    expand_struct,
)
from fleetdeed.llm.viterbi import NO_PIECE, StreamingViterbi

# The whitespace marker used in pieces, and the decoded text of an unknown ID.
_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Enum values for piece types and model types in the model protobuf.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_CHUNK_BYTES = 1 << 20


def encode_texts(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Tokenize `text`, adding `ids`, `n_ids` and `round_trip` (whether the IDs decode back to it).

    Null or empty text has no IDs and counts as a successful round trip. Rows are encoded
    independently, so duplicates are preserved. Existing columns with these names are overwritten.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    get_tokenizer = _broadcast_tokenizer(docs_df.sparkSession, model_file)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, length in split_by_bytes(batch, _CHUNK_BYTES):
                texts = batch.slice(start, length).to_pylist()
                ids = get_tokenizer().encode(texts)
                decoded_texts = (
                    get_tokenizer().decode(token_ids.values.to_numpy())
                    for token_ids in ids
                )
                round_trip = pa.array(
                    [text == decoded for text, decoded in zip(texts, decoded_texts)]
                )
                fields = [ids, ids.value_lengths().cast(pa.int64()), round_trip]
                yield pa.StructArray.from_arrays(fields, ["ids", "n_ids", "round_trip"])

    encode_udf = arrow_udf(encode, "ids array<int>, n_ids long, round_trip boolean")
    return expand_struct(docs_df, encode_udf(whole_text()))


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting it if it exists.

    A null array decodes to null. Null or out-of-vocabulary IDs decode as unknown pieces.
    """
    get_tokenizer = _broadcast_tokenizer(df.sparkSession, model_file)

    def decode(ids: list[int | None] | None) -> tuple:
        if ids is None:
            return (None,)
        return (
            get_tokenizer().decode(
                [-1 if token_id is None else token_id for token_id in ids]
            ),
        )

    return expand_struct(df, apply_per_row(decode, "text string", col("ids")))


def _broadcast_tokenizer(
    spark: SparkSession, model_file: str
) -> Callable[[], "PieceTokenizer"]:
    with open(model_file, "rb") as file:
        model = file.read()
    _parse_model(model)
    return broadcast_with_worker_cache(spark, PieceTokenizer, model)


class PieceTokenizer:
    """Encoder and decoder built from a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        pieces, is_bpe = _parse_model(model)
        piece_to_id = {
            text.replace(_SPACE_MARKER, " "): token_id
            for token_id, (text, _, piece_type) in enumerate(pieces)
            if piece_type == _NORMAL
        }
        scores = [score for _, score, _ in pieces]
        self._search = StreamingViterbi(
            {text: scores[piece_to_id[text]] for text in piece_to_id}, is_bpe
        )
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._adds_space = self._normalize("a").startswith(_SPACE_MARKER)
        self._spans_words = any(" " in text.lstrip(" ") for text in piece_to_id)
        self._kinds = np.array([piece_type for _, _, piece_type in pieces])
        self._surfaces = np.array(
            [_decode_piece(text, piece_type) for text, _, piece_type in pieces], object
        )
        (self._unknown,) = np.flatnonzero(self._kinds == _UNKNOWN)
        self._byte_ids = sorted(
            np.flatnonzero(self._kinds == _BYTE), key=self._surfaces.item
        )
        self._node_ids = np.array(
            [piece_to_id.get(text, self._unknown) for text in self._search.nodes]
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each text.

        If no piece spans a word boundary, every segmentation splits there. Each distinct word is
        then treated as a separate stream and segmented only once.
        """
        normalized = [
            self._normalize(text).replace(_SPACE_MARKER, " ").encode() for text in texts
        ]
        data = b"".join(normalized)
        text_starts = np.cumsum([0, *map(len, normalized)])
        is_stream_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_stream_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_stream_start[text_starts] = True
        stream_offsets = np.flatnonzero(is_stream_start)

        buffers = pa.py_buffer(stream_offsets), pa.py_buffer(data)
        streams = pa.LargeStringArray.from_buffers(
            len(stream_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._encode_streams(streams.dictionary).take(streams.indices)
        first_stream_indices = stream_offsets.searchsorted(text_starts)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_stream_indices), ids.values
        )

    def _encode_streams(self, streams: pa.Array) -> pa.ListArray:
        """Encode each stream, using byte fallback for unknown characters.

        If the model has no byte pieces, consecutive unknown characters become a single unknown ID.
        """
        text = "".join(streams.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(text.encode("utf-32"), np.uint32)[1:]
        end_nodes = self._search.cut(code_points, pc.utf8_length(streams).to_numpy())

        data = np.frombuffer(text.encode(), np.uint8)
        stream_offsets = np.append(0, np.cumsum(pc.binary_length(streams)))
        is_char_start = data & 0xC0 != 0x80
        end_nodes = end_nodes[np.cumsum(is_char_start) - 1]
        ids = self._node_ids[end_nodes]
        keep_mask = is_char_start & (end_nodes != NO_PIECE)
        is_unknown = (end_nodes != NO_PIECE) & (ids == self._unknown)
        if self._byte_ids:
            ids[is_unknown] = np.take(self._byte_ids, data[is_unknown])
            keep_mask |= is_unknown
        else:
            is_repeated_unknown = is_unknown & np.roll(is_unknown, 1)
            is_repeated_unknown[stream_offsets[:-1]] = False
            keep_mask &= ~is_repeated_unknown
        positions = np.flatnonzero(keep_mask)
        return pa.ListArray.from_arrays(
            positions.searchsorted(stream_offsets), ids[positions].astype(np.int32)
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode IDs to text, dropping control pieces and replacing invalid UTF-8 with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        ids = ids[self._kinds[ids] != _CONTROL]
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        has_dummy_prefix = (
            self._adds_space and len(ids) and self._kinds[ids[0]] == _NORMAL
        )
        return text.removeprefix(" ") if has_dummy_prefix else text


def _decode_piece(text: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        _UNKNOWN_TEXT if piece_type == _UNKNOWN else text.replace(_SPACE_MARKER, " ")
    ).encode()


def _parse_model(model: bytes) -> tuple[list[tuple[str, float, int]], bool]:
    """Return a model's pieces as (text, score, type) in ID order, and whether it is a BPE model."""
    pieces, trainer_spec = [], {}
    for field_number, message in _parse_protobuf_fields(model):
        if field_number == 1:
            piece = dict(_parse_protobuf_fields(message))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            pieces.append((piece[1].decode(), score, piece.get(3, _NORMAL)))
        elif field_number == 2:
            trainer_spec.update(_parse_protobuf_fields(message))
    model_type = trainer_spec.get(3, _UNIGRAM)
    piece_types = {piece_type for _, _, piece_type in pieces}
    if model_type not in (_UNIGRAM, _BPE) or piece_types - {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces work."
        )
    return pieces, model_type == _BPE


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
