"""Words of UTF-8 texts and 64-bit hashes of words and of runs of words, computed with numpy.

A word is a longest run of bytes that are neither a space nor one of the control characters tab to
carriage return, the same split as ``bytes.split()``. Hashes depend on the bytes alone, so every
executor and every rerun computes the same ones.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 2  # 3 modulo 4, so that it keeps order in the low bits too
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n - 1``, kept for the next text."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table


def word_spans(data: bytes, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end; with ``letters``, punctuation separates too."""
    chars = np.frombuffer(data, np.uint8)
    solid = np.zeros(len(data) + 2, bool)
    if letters:
        solid[1:-1] = (chars > 127) | ((chars | np.uint8(32)) - np.uint8(97) < 26) | (chars - np.uint8(48) < 10)
    else:
        np.logical_and(chars != 32, chars - np.uint8(9) > 4, out=solid[1:-1])  # 9 to 13 are the control characters
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, letters: bool = False, stem: int | None = None) -> np.ndarray:
    """One hash per word, in text order; with ``stem``, of its first ``stem`` bytes only."""
    starts, ends = word_spans(data, letters)
    if not len(starts):
        return np.zeros(0, np.uint64)
    if stem is not None:
        ends = np.minimum(ends, starts + stem)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.frombuffer(data, np.uint8) * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words.

    The hash of a run is built from those of runs half as long, so a window of twenty words takes
    five passes rather than twenty.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    found, covered, block, size = None, 0, hashes, 1
    while True:
        if length & size:
            here = block[covered : covered + n]
            found = here if found is None else found * np.uint64(pow(_BASE, size, 1 << 64)) + here
            covered += size
        if covered == length:
            return mix(found)
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


def covered_words(run_starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a run of ``length`` words starting at one of ``run_starts``."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, run_starts, 1)
    np.add.at(depth, run_starts + length, -1)
    return np.cumsum(depth[:-1]) > 0
