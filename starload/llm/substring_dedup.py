"""Removal of passages that occur more than once in a corpus, inside one text or across texts.

A window of `width` words is a repeat when the same word sequence starts anywhere else. Windows are found level by
level. The first level looks at windows of about half the width, and only at those that both copies of a longer
repeat are sure to pick: the lowest hash among the short windows of each long one. Where a short window is repeated,
and only there, the level of twice the length is hashed and counted. No candidate is lost, since every repeated long
window holds the same picked short window in all its copies.

Only hashes and positions are shuffled for counting. Texts move once, to meet the positions found in them, and equal
texts share one set of positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import words

WINDOW_WORDS = 35
HIGHEST = words.TOP


def _long_windows(block: words.Words, width: int, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short-window hashes, the lowest of them in each long window, and which long windows lie in one text."""
    short = words.window_hashes(block.hashes, base)
    lowest = words.sliding(short, width - base + 1, np.minimum)
    return short, lowest, words.room_left(block.offsets)[:len(lowest)] >= width


def _picked(block: words.Words, width: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word position of the short windows that are the lowest of some long window."""
    if len(block.hashes) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    short, lowest, whole = _long_windows(block, width, base)
    span = width - base + 1
    edge = np.zeros(span - 1, dtype=np.uint64)
    highest = words.sliding(np.concatenate((edge, np.where(whole, lowest, 0), edge)), span, np.maximum)
    at = np.flatnonzero(highest[:len(short)] == short)
    return short[at], at


def _emit_picked(width: int, base: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, bounds in words.text_blocks(batch.column(1)):
                block = words.hash_words(data, bounds)
                hashes, at = _picked(block, width, base)
                text = np.searchsorted(block.offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(keys[first:last][text]),
                     pa.array((at - block.offsets[text]).astype(np.int32))], names=["gram", "key", "at"])

    return run


def _flags(block: words.Words, positions: pa.Array, first: int, last: int, length: int) -> np.ndarray:
    """Marks word positions listed per text (a list column, null for none) in the block's numbering."""
    marks = np.zeros(length, dtype=bool)
    lists = positions.slice(first, last - first)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(flat):
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        marks[flat + np.repeat(block.offsets[:-1], counts)] = True
    return marks


def _emit_long(width: int, base: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, last, data, bounds in words.text_blocks(batch.column("text")):
                block = words.hash_words(data, bounds)
                if len(block.hashes) < width:
                    continue
                short, lowest, whole = _long_windows(block, width, base)
                repeated = _flags(block, batch.column("found"), first, last, len(short))
                reached = words.sliding(np.where(repeated, short, HIGHEST), width - base + 1, np.minimum)
                at = np.flatnonzero(whole & (reached == lowest))
                text = np.searchsorted(block.offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.window_hashes(block.hashes, width)[at].view(np.int64)),
                     pa.array(keys[first:last][text]), pa.array((at - block.offsets[text]).astype(np.int32))],
                    names=["gram", "key", "at"])

    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for first, last, data, bounds in words.text_blocks(batch.column("text")):
                block = words.hash_words(data, bounds)
                starts = _flags(block, batch.column("found"), first, last, len(block.hashes))
                change = np.zeros(len(starts) + width + 1, dtype=np.int32)
                change[:len(starts)] += starts
                change[width:width + len(starts)] -= starts
                covered = np.cumsum(change)[:len(starts)] > 0
                raw, gone = data.tobytes(), np.concatenate(([0], np.cumsum(covered)))
                total += np.diff(block.offsets).tolist()
                removed += (gone[block.offsets[1:]] - gone[block.offsets[:-1]]).tolist()
                for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                    stay = np.flatnonzero(~covered[a:b]) + a
                    kept.append(b" ".join(map(raw.__getitem__, map(
                        slice, block.starts[stay].tolist(), block.ends[stay].tolist()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary())], names=["id", "n_words", "n_removed", "kept"])

    return run


def _repeated(rows: DataFrame) -> DataFrame:
    """Positions, per text, of the windows whose hash occurs more than once in the corpus."""
    twice = rows.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    return rows.join(twice, "gram", "left_semi").groupBy("key").agg(F.collect_set("at").alias("found"))


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Removes every word covered by a repeated window of `width` words (at least 2).

    Returns one row per input row: the id, n_words, n_removed and kept (the remaining words joined by one space, as
    UTF-8 bytes). All copies of a repeat go, the first included. A null or empty text has no words; texts shorter than
    the window are kept whole; repeated rows count as copies of each other; ids may be null or repeat.
    """
    base = (width + 1) // 2
    text = docs.select(F.xxhash64(text_column).alias("key"), words.as_bytes(text_column).alias("text"),
                       F.col(id_column).alias("id"))
    schema = "gram long, key long, at int"
    short = _repeated(text.select("key", "text").mapInArrow(_emit_picked(width, base), schema))
    long = _repeated(text.join(short, "key").mapInArrow(_emit_long(width, base), schema))
    id_type = text.schema["id"].dataType.simpleString()
    return text.join(long, "key", "left").mapInArrow(
        _cut(width), f"id {id_type}, n_words long, n_removed long, kept binary").withColumnRenamed("id", id_column)


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the 35-word passages that occur elsewhere: word counts and a digest of what is left."""
    found = remove_repeats(words.read_documents(spark, source_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
