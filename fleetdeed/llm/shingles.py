"""Compute word shingle sets and their MinHashes, one megabyte of text at a time."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetdeed.llm.words import Words, to_list_array, hash_pairs, offsets


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
        encoded.indices
    ]

    counts = np.maximum(words.lengths - shingle_size + 1, np.sign(words.lengths))
    shingle_offsets = offsets(counts)
    word_offsets = offsets(words.lengths)
    shingle_starts = np.arange(shingle_offsets[-1]) + np.repeat(
        (word_offsets - shingle_offsets)[:-1], counts
    )
    text_ends = np.repeat(word_offsets[1:], counts)
    shingles = word_hashes[shingle_starts]
    for shift in range(1, shingle_size):
        next_hashes = word_hashes.take(shingle_starts + shift, mode="clip") * (
            shingle_starts + shift < text_ends
        )
        shingles = hash_pairs(shingles, next_hashes)

    shingles = shingles.view(np.int64)
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[shingle_offsets[:-1][counts > 0]] = True
    return pa.ListArray.from_arrays(
        offsets(is_first_occurrence)[shingle_offsets], shingles[is_first_occurrence]
    )


def compute_half_keys(
    shingle_sets: pa.ListArray, num_bands: int, hashes_per_band: int, seed: int
) -> pa.ListArray:
    """Return one hash per band of `hashes_per_band` MinHashes for each set. Empty sets get none."""
    sizes = np.diff(shingle_sets.offsets)
    starts = offsets(sizes)[:-1][sizes > 0]
    # An odd multiplier permutes the odd 32-bit integers, which suffices for already hashed inputs.
    elements = shingle_sets.flatten().to_numpy().astype(np.uint32) | np.uint32(1)
    keys = np.empty((len(starts), num_bands), np.uint64)
    for band in range(num_bands):
        key = np.full(len(starts), band, np.uint64)
        for hash_index in range(hashes_per_band):
            multiplier = np.uint32(
                xxhash.xxh32_intdigest(b"%d %d" % (band, hash_index), seed) | 1
            )
            key = hash_pairs(key, np.minimum.reduceat(elements * multiplier, starts))
        keys[:, band] = key
    return to_list_array(keys.view(np.int64).ravel(), np.sign(sizes) * num_bands)
