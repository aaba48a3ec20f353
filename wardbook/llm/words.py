"""Fingerprints of words and word sequences, computed for a whole text at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20

#: Odd 64-bit constants of the mixing steps.
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_SHIFT = np.uint64(31)


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a UTF-8 text, in lists of about a megabyte.

    Blocks end at white space, so a very long text never becomes one list.
    """
    at = 0
    while at < len(text):
        end = len(text)
        if at + _BLOCK < end and (space := _SPACE.search(text, at + _BLOCK)):
            end = space.start()
        yield text[at:end].split()
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit fingerprint for each word of a UTF-8 text."""
    parts = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) for words in word_blocks(text)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = left * _A + (right ^ (right >> _SHIFT)) * _B
    h = (h ^ (h >> _SHIFT)) * _C
    return h ^ (h >> _SHIFT)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint for every run of ``length`` consecutive words, in order of their starts.

    Runs of 1, 2, 4, ... words are combined, so the cost grows with the
    logarithm of the length.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found, done, run, size = None, 0, words, 1
    while True:
        if length & size:
            part = run[done : done + n]
            found = part if found is None else _mixed(found, part)
            done += size
        if done == length:
            return found
        run = _mixed(run[:-size], run[size:])
        size *= 2
