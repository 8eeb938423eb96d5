"""Finds benchmark passages in a corpus, also where single words were changed.

Spaced seeds: a mask looks at some words of a window and ignores the others, so a changed word under an ignored place
doesn't hide the match. The masks together ignore every place once. Hashes of the masked benchmark windows form a table
that is joined with those of the documents; for each hit the document and the passage are laid side by side, and the
stretch where they agree, up to the changes allowed, must be long enough. A passage shorter than a mask has one hash of
all its words and must agree whole.

The benchmark may be of any size: it is hashed, joined and compared in tasks. A filter of fixed size spares most windows
of the documents the join; when it fills up, it only spares less. Only documents with a hit move to meet their passages,
and equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import words
from starload.llm.frozen import frozen

MASKS = ("011011011", "101101101", "110110110")
MASK_WORDS = 9
LEAST_WORDS = 10  # agreeing words that make a match; a shorter passage must agree whole
SURE_WORDS = 5  # agreeing words that remove a document whatever its length
SURE_SHARE = 0.25  # of a document's words, so that fewer agreeing ones remove it
CHANGE_COST = 2  # agreeing words that make up for a changed one
FILTER_WORDS = 1 << 17  # 64-bit words of the filter, a power of two


def _hash_text(data: np.ndarray, bounds: np.ndarray) -> words.Words:
    return words.hash_words(data, bounds, True, words.IS_LETTER_OR_DIGIT, words.sign_breaks(data))


def masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that a mask looks at, from each position on."""
    size = len(hashes) - len(mask) + 1
    if size <= 0:
        return hashes[:0]
    total = np.full(size, np.uint64(int(mask, 2)))
    for at, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(words.WORD_BASE) + hashes[at:at + size]
    return words.mix(total)


def _filter_of(windows: DataFrame) -> np.ndarray:
    """A filter that every window hash of the benchmark passes: two bits in one of its words."""
    found = windows.groupBy(F.pmod("hash", F.lit(FILTER_WORDS)).alias("word")).agg(F.expr(
        "bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, 58) as int))"
        " | shiftleft(1L, cast(shiftrightunsigned(hash, 52) & 63 as int)))").alias("bits")).collect()
    marks = np.zeros(FILTER_WORDS, dtype=np.int64)
    marks[[row["word"] for row in found]] = [row["bits"] for row in found]
    return marks.view(np.uint64)


def _passes(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (hashes >> np.uint64(58)) | one << (hashes >> np.uint64(52) & low)
    return marks[hashes & np.uint64(len(marks) - 1)] & bits == bits


def _placed(keys: np.ndarray, offsets: np.ndarray, size: int, marks: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hash, text and position in it of the windows that lie in one text and pass the filter, if there is one."""
    at = np.arange(len(keys)) if marks is None else np.flatnonzero(_passes(marks, keys))
    text = np.searchsorted(offsets, at, side="right") - 1
    whole = at + size <= offsets[text + 1]
    at, text = at[whole], text[whole]
    return keys[at], text, at - offsets[text]


def _windows_of_passages(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, passage and position in it of all masked windows, and of each passage that is shorter than a mask."""
    found, sizes = [], np.diff(offsets)
    for mask in MASKS:
        found.append(_placed(masked_hashes(hashes, mask), offsets, MASK_WORDS))
    for size in range(1, MASK_WORDS):
        keys, texts, places = _placed(words.window_hashes(hashes, size), offsets, size)
        whole = sizes[texts] == size
        found.append((keys[whole], texts[whole], places[whole]))
    return tuple(map(np.concatenate, zip(*found)))


def _windows_of_documents(hashes: np.ndarray, offsets: np.ndarray, marks: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, ...]:
    """Hash, text and position in it of the windows that pass the filter; `sizes` are those of short passages."""
    found = [_placed(masked_hashes(hashes, mask), offsets, MASK_WORDS, marks) for mask in MASKS]
    for size in sizes:
        keys, texts, places = _placed(words.window_hashes(hashes, size), offsets, size, marks)
        # short passages agree whole or not at all, so one place in a text is as good as all
        _, last = np.unique(np.stack((texts, keys.view(np.int64)))[:, ::-1], axis=1, return_index=True)
        found.append((keys[::-1][last], texts[::-1][last], places[::-1][last]))
    return tuple(map(np.concatenate, zip(*found)))


def _window_rows(keys: np.ndarray, hashes: np.ndarray, texts: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(keys[texts]), pa.array(places.astype(np.int32))],
        names=["hash", "key", "at"])


def _hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each passage, as bytes."""
    for batch in batches:
        found = []
        for _, _, data, bounds in words.text_blocks(batch.column("text")):
            block = _hash_text(data, bounds)
            found += [block.hashes[a:b].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("passage"), batch.column("item"), pa.array(found, pa.binary())], names=["passage", "item", "words"])


def _passage_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("passage").to_numpy(zero_copy_only=False)
        for first, last, data, bounds in words.text_blocks(batch.column("words")):
            yield _window_rows(keys[first:last], *_windows_of_passages(data.view(np.uint64), bounds // 8))


def _document_windows(marks: np.ndarray, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, last, data, bounds in words.text_blocks(batch.column("text")):
                block = _hash_text(data, bounds)
                yield _window_rows(keys[first:last], *_windows_of_documents(block.hashes, block.offsets, marks, sizes))

    return run


def best_stretch(document: np.ndarray, passage: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Agreeing words, first and end word (in the document) of the best stretch with the passage laid at `shift`."""
    start, end = max(shift, 0), min(shift + len(passage), len(document))
    same = document[start:end] == passage[start - shift:end - shift]
    score = np.concatenate(([0], np.cumsum(np.where(same, 1, -CHANGE_COST))))
    gain = score - np.minimum.accumulate(score)
    b = int(np.argmax(gain))
    a = int(np.argmin(score[:b + 1]))
    return int(same[a:b].sum()), start + a, start + b


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best match of each text with each passage that was hit, if it is long enough."""
    for batch in batches:
        rows, found = [], []
        for first, _, data, bounds in words.text_blocks(batch.column("text")):
            block = _hash_text(data, bounds)
            for row, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:]), first):
                for hit in batch.column("hits")[row].as_py():
                    passage = np.frombuffer(hit["words"], dtype=np.uint64)
                    match = max(best_stretch(block.hashes[a:b], passage, shift) for shift in hit["shifts"])
                    if match[0] >= min(LEAST_WORDS, len(passage)):
                        rows.append(row)
                        found.append((hit["item"], *match, b - a))
        columns = zip(*found) if found else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows, pa.int64())), *(pa.array(values, pa.int64()) for values in columns)],
            names=["key", "item", "shared", "start", "end", "length"])


def _text_key(text_column: str) -> Column:
    return F.xxhash64(words.as_bytes(text_column))


def _matches(docs: DataFrame, benchmark: DataFrame, text_column: str, item_column: str, item_text_column: str) -> DataFrame:
    """Key of the text, passage id, agreeing words, first and end word of each match and the text's length, once for equal texts."""
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), words.as_bytes(item_text_column).alias("text"))
    passages = frozen(items.distinct().select(F.xxhash64("item", "text").alias("passage"), "item", "text").mapInArrow(
        _hash_passages, "passage long, item long, words binary"))
    windows = frozen(passages.select("passage", "words").mapInArrow(_passage_windows, "hash long, key long, at int"))
    length = (F.octet_length("words") / 8).cast("int").alias("n")
    sizes = [row["n"] for row in passages.select(length).where(f"n > 0 and n < {MASK_WORDS}").distinct().collect()]

    texts = docs.select(_text_key(text_column).alias("key"), words.as_bytes(text_column).alias("text"))
    met = texts.mapInArrow(_document_windows(_filter_of(windows), sizes), "hash long, key long, at int").join(
        windows.select("hash", F.col("key").alias("passage"), F.col("at").alias("place")), "hash")
    hits = frozen(met.select("key", "passage", (F.col("at") - F.col("place")).alias("shift")).distinct())

    laid = hits.groupBy("key", "passage").agg(F.collect_list("shift").alias("shifts")).join(passages, "passage").groupBy(
        "key").agg(F.collect_list(F.struct("item", "shifts", "words")).alias("hits"))
    suspects = texts.join(hits, "key", "left_semi").dropDuplicates(["key"])
    return frozen(suspects.join(laid, "key").mapInArrow(_compare, "key long, item long, shared long, start long, end long, length long"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every document that holds benchmark text, with the passage: one row per document row and passage.

    Words are runs of letters and digits, A-Z as a-z, and single Chinese and Japanese characters. A match has LEAST_WORDS
    agreeing words or, for a shorter passage, all of it; a changed word costs CHANGE_COST agreeing ones. No passage is too
    short, so one of a single common word is found wherever the word occurs; signs between words don't count. Returns the
    ids, n_shared (agreeing words of the best stretch), and its first and end word in the document. Null and empty
    texts match nothing; documents without a match have no row; repeated documents have a row each.
    """
    found = _matches(docs, benchmark, text_column, item_column, item_text_column)
    return docs.select(F.col(id_column).alias("id"), _text_key(text_column).alias("key")).join(found, "key").select(
        "id", "item", "shared", "start", "end").toDF(id_column, item_column, "n_shared", "start_word", "end_word")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark text, with all their columns.

    Text is found as by `find_leaks`. Passages of fewer than SURE_WORDS words, such as "yes", occur in many texts by themselves;
    they only count in a document that consists of them to a share of SURE_SHARE.
    """
    found = _matches(docs, benchmark, text_column, item_column, item_text_column).where(
        (F.col("shared") >= SURE_WORDS) | (F.col("shared") >= SURE_SHARE * F.col("length")))
    return docs.join(found, _text_key(text_column) == found["key"], "left_anti")


def leaked_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_leaks(words.read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
