"""Cuts texts into the pieces that byte-level tokenizers encode one by one.

The cut is the one of the pattern PIECES. Since a piece begins where the kind of character changes, up to a few rules
for white space and English endings, all borders of many texts are found at once on arrays of code points.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")  # after an apostrophe


@cache
def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            first, last = (ord(run[0][at]) for at in (0, -1))
            kinds[first:last + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


def _starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flags the characters that begin a piece; `bounds` are where the texts begin, and the end."""
    kinds, size = _kinds()[codes], len(codes)
    begins = np.zeros(size + 4, dtype=bool)
    begins[1:size] = kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    fresh = np.zeros(size + 4, dtype=bool)
    fresh[bounds] = True
    # The last white space before other characters is a piece of its own, or begins theirs if it is a blank.
    before = np.flatnonzero(space[:-1] & ~space[1:] & ~fresh[1:size])
    begins[before] = True
    begins[before[codes[before] == 0x20] + 1] = False
    begins |= fresh
    quotes = np.flatnonzero((codes == 0x27) & begins[:size])
    if len(quotes):
        text_ends = bounds[np.searchsorted(bounds, quotes, side="right")]
        padded = np.concatenate((codes, np.zeros(2, dtype=codes.dtype)))
        for ending in ENDINGS:
            found = quotes + len(ending) < text_ends
            for shift, letter in enumerate(ending, 1):
                found &= padded[quotes + shift] == ord(letter)
            begins[quotes[found] + 1] = False
            begins[quotes[found] + len(ending) + 1] = True
    return begins[:size]


def cut_texts(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, in order; together they are the text."""
    joined = "".join(texts)
    if not joined:
        return [[] for _ in texts]
    bounds = np.concatenate(([0], np.cumsum(list(map(len, texts)))))
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    starts = np.flatnonzero(_starts(codes, bounds))
    per_text = np.searchsorted(starts, bounds).tolist()
    starts = [*starts.tolist(), len(joined)]
    pieces = [joined[a:b] for a, b in zip(starts, starts[1:])]
    return [pieces[a:b] for a, b in zip(per_text, per_text[1:])]
