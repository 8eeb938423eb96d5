"""Word hashes for whole Arrow batches of texts.

Words are maximal runs of bytes other than space and the control characters 0x09-0x0D. They are hashed with a
polynomial over their bytes, evaluated for all words of a block at once from one running sum, so no Python code
runs per word. Windows of words are hashed from the word hashes by doubling: a window of 2n words combines two
windows of n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18  # text hashed at a time, with some ten times as much beside it; a longer text makes a block of its own
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every input bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
IS_LETTER_OR_DIGIT = IS_LETTER.copy()
IS_LETTER_OR_DIGIT[48:58] = True
BEGINS_SIGN = np.zeros(256, dtype=bool)  # first bytes of Chinese and Japanese characters, wide forms and emoji
BEGINS_SIGN[[*range(0xE3, 0xEA), 0xEF, 0xF0]] = True
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64, at least `size` of each."""
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", BYTE_BASE), ("down", pow(BYTE_BASE, -1, 1 << 64))):
            steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


class Words(NamedTuple):
    """The words of a block: hash, first and end byte of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def as_bytes(text: Column | str) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Splits a binary column into blocks: (first row, end row, bytes, bounds of each text in the bytes)."""
    large = pa.types.is_large_binary(column.type)
    _, positions, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(positions, dtype=np.int64 if large else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def sign_breaks(data: np.ndarray) -> np.ndarray:
    """Flags the bytes where a character of a script without spaces begins, and those right behind one."""
    begins = BEGINS_SIGN[data]
    breaks, long = begins.copy(), data == 0xF0
    breaks[3:] |= (begins & ~long)[:-3]
    breaks[4:] |= long[:-4]
    return breaks


def hash_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False, members: np.ndarray = IS_WORD,
               breaks: np.ndarray | None = None) -> Words:
    """Hashes every word of a block of texts.

    `fold_case` treats A-Z as a-z, `members` flags the bytes of words, by value, and `breaks` the bytes of the block that
    begin a new word even inside a run of them.
    """
    size = len(data)
    if size == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    inside = members[data]
    before = np.concatenate(([False], inside[:-1]))
    before[bounds[bounds < size]] = False
    after = np.concatenate((inside[1:], [False]))
    after[bounds[bounds > 0] - 1] = False
    if breaks is not None:
        before[breaks] = False
        after[:-1][breaks[1:]] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _power_tables(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((FOLDED_VALUES if fold_case else BYTE_VALUES)[data] * up[:size], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * down[starts]), starts, ends, np.searchsorted(starts, bounds))


def stem_hashes(data: np.ndarray, block: Words, length: int) -> np.ndarray:
    """Hash of the first `length` bytes of each word, A-Z as a-z."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(FOLDED_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[np.minimum(block.ends, block.starts + length)] - sums[block.starts]) * down[block.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` words from each position on; windows may run over text bounds."""

    def rolled(n: int) -> np.ndarray:
        if n == 1:
            return hashes
        half = rolled(n // 2)
        shift = np.uint64(pow(WORD_BASE, n // 2, 1 << 64))
        out = half[:len(half) - n // 2] + half[n // 2:] * shift
        if n % 2:
            out = out[:-1] + hashes[n - 1:] * np.uint64(pow(WORD_BASE, n - 1, 1 << 64))
        return out

    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    return mix(rolled(width) + np.uint64(width))


def sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of the `span` values from each position on, by doubling."""
    out, reach = values, 1
    while reach < span:
        step = min(reach, span - reach)
        out = pick(out[:len(out) - step], out[step:])
        reach += step
    return out


def room_left(offsets: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed documents."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")
