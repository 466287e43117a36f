"""Fuzzy blocking keys: two 64-bit fingerprints within Hamming distance 3 always share a key.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords. Decoding a word and its 23 neighbours yields either one codeword or six. Two words
that differ in at most two bits have a neighbour in common, and so share one of those codewords
(Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing",
2000).
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_CODEWORDS = 6

# Bit widths of the parts of a fingerprint: two Golay segments and two tails.
_PART_BITS = (23, 23, 9, 9)
# Each layout uses a part's exact bits, the index of a nearby codeword (which tolerates two bit
# errors), or nothing. With three errors, some layout still matches: if both tails have an error,
# one segment is exact and the other near; if a segment has all three, the other parts are exact.
_KEY_LAYOUTS = (
    ("near", "near", "exact", None),
    ("near", "near", None, "exact"),
    ("exact", "near", None, None),
    ("near", "exact", None, None),
    ("exact", None, "exact", "exact"),
    (None, "exact", "exact", "exact"),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _generate_error_patterns(max_bits: int) -> np.ndarray:
    positions = (
        bits for n in range(max_bits + 1) for bits in combinations(range(_WORD_BITS), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in positions])


_BIT_FLIP_MASKS = _generate_error_patterns(1)
_ERROR_BY_SYNDROME = _generate_error_patterns(3)[
    np.argsort(_compute_syndromes(_generate_error_patterns(3)))
]


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices that each 23-bit word and its neighbours decode to.

    Each word gets a row of six entries, padded with -1.
    """
    errors = _ERROR_BY_SYNDROME[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(_BIT_FLIP_MASKS)
    ]
    indices = np.sort((words[:, None] ^ _BIT_FLIP_MASKS ^ errors) >> _CHECK_BITS)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -_MAX_CODEWORDS:]


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all blocking keys and their signed 64-bit source fingerprints.

    A fingerprint has 69 keys on average. Each key carries at least 33 bits, so random collisions
    put few fingerprints under the same key, even among billions.
    """
    shifts = np.cumsum((0, *_PART_BITS[:-1]))
    parts = [
        fingerprints >> shift & (1 << bits) - 1
        for shift, bits in zip(shifts, _PART_BITS)
    ]
    values_by_mode = {
        "exact": [part[:, None] for part in parts],
        "near": [find_nearby_codewords(segment) for segment in parts[:2]],
    }
    all_keys, all_indices = [], []
    for layout_id, layout in enumerate(_KEY_LAYOUTS):
        indices = np.arange(len(fingerprints))
        keys = np.full(len(fingerprints), layout_id)
        for part_index, mode in enumerate(layout):
            if mode:
                values = values_by_mode[mode][part_index][indices]
                row, column = np.nonzero(values >= 0)
                indices = indices[row]
                keys = keys[row] << _PART_BITS[part_index] | values[row, column]
        all_keys.append(keys)
        all_indices.append(indices)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_indices)]
