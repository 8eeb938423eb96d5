"""Exact similarity join of texts by the Jaccard likeness of their word n-grams, with the groups it forms.

The documents and their n-grams form a sparse 0/1 matrix M; the overlaps of all pairs are the entries of M x M'. The
product is never formed whole. Bounds that follow from the set sizes decide which entries can matter:

* Equal n-gram sets are one row of M, a class.
* Two sets of likeness t share more than a (1 - t) part of either one, so in any fixed order of the n-grams the first
  (1 - t) * size + 1 of both have one in common. Only these leading columns are multiplied. The order puts n-grams
  from crowded hash buckets last, so passages that many texts share rarely lead.
* Each leading column is a block. In a first product every class meets only the block leader it shares most columns
  with, one pair per class. A block is led by the class with the fewest n-grams of its own, which is the copy nearest
  to the common source. So groups of near copies, however large, fall together here without forming all pairs.
* In the second product, the classes that a block still holds apart from its main group meet the rest of the block.
  Each class has a row of parity bits, one per hash bucket of its n-grams. Two sets differ in at least as many n-grams
  as their parities differ in bits, so most pairs that are too far apart are discarded as they meet.

Overlaps are accumulated over the leading columns. What lies behind them can add a known number at most, so a pair whose
sum falls short of the bound for its sizes is discarded. The others get their exact overlap from the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm import words
from starload.llm.components import connected_components
from starload.llm.frozen import frozen

SHINGLE_WORDS = 5
LIKENESS_PERCENT = 80
BUCKETS = 1 << 18
BUCKET_SHIFT = np.uint64(46)
MARKS = 1 << 23  # bits of the filter that spares texts of no pair a shuffle; when it fills up, it only spares less
PARITY_BITS = 256
SALTS = 64  # parts into which the block of a crowded n-gram is dealt


def _sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text of fewer words has one for its whole sequence."""
    block = words.hash_words(data, bounds, fold_case=True)
    grams = words.window_hashes(block.hashes, width)
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        yield np.unique(grams[a:b - width + 1]) if b - a >= width else words.window_hashes(
            block.hashes[a:b], b - a) if b > a else grams[:0]


def _class_of(grams: np.ndarray) -> int:
    return int(words.mix(np.array([words.mix(grams + words.TOP).sum() + np.uint64(len(grams))])).view(np.int64)[0])


def _parities(grams: np.ndarray) -> np.ndarray:
    """For each of `PARITY_BITS` buckets, whether it holds an odd number of the n-grams; packed into 64-bit words."""
    counts = np.bincount((grams % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _count_buckets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in words.text_blocks(batch.column(0)):
                block = words.hash_words(data, bounds, fold_case=True)
                grams = words.window_hashes(block.hashes, width)
                whole = words.room_left(block.offsets)[:len(grams)] >= width
                counts += np.bincount((grams[whole] >> BUCKET_SHIFT).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["bucket", "n"])

    return run


def crowded_buckets(texts: DataFrame, width: int) -> np.ndarray:
    """Flags the hash buckets that hold far more n-grams of the corpus than their even share."""
    counted = texts.mapInArrow(_count_buckets(width), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counted = frozen(counted)
    mean = (counted.agg(F.sum("n")).first()[0] or 0) / BUCKETS
    flags = np.zeros(BUCKETS, dtype=bool)
    flags[[row["bucket"] for row in counted.where(F.col("n") > mean + 8 * mean ** 0.5 + 20).collect()]] = True
    return flags


def _lead_columns(width: int, percent: int, crowded: np.ndarray):
    """Per text: its id, set size, class and, the first time a task meets the class, its leading n-grams and parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, classes, rare, leading, parities = [], [], [], [], []
            for _, _, data, bounds in words.text_blocks(batch.column("text")):
                for grams in _sets(data, bounds, width):
                    sizes.append(n := len(grams))
                    classes.append(key := _class_of(grams) if n else None)
                    if not n or key in seen:
                        rare.append(None)
                        leading.append(None)
                        parities.append(None)
                        continue
                    seen.add(key)
                    hot = crowded[grams >> BUCKET_SHIFT]
                    lead = np.concatenate((grams[~hot], grams[hot]))[:n + 1 + -n * percent // 100]
                    rare.append(n - int(hot.sum()))
                    leading.append(lead.view(np.int64))
                    parities.append(_parities(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(rare, pa.int64()), pa.array(leading, pa.list_(pa.int64())),
                 pa.array(parities, pa.list_(pa.int64()))],
                names=["id", "size", "class", "rare", "leading", "parities"])

    return run


def _marks(classes: DataFrame) -> np.ndarray:
    """A filter of fixed size that every one of the classes (column class) passes."""
    bit = F.pmod("class", F.lit(MARKS))
    found = classes.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(class, {MARKS}) % 64 as int))")).alias("bits")).collect()
    marks = np.zeros(MARKS // 64, dtype=np.int64)
    marks[[row["word"] for row in found]] = [row["bits"] for row in found]
    return np.unpackbits(marks.view(np.uint8), bitorder="little")


def _classes_once(width: int, marks: np.ndarray):
    """Class and text, once for each class that a task meets and that may be wanted."""
    packed = np.packbits(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, wanted = set(), np.unpackbits(packed)
        for batch in batches:
            for first, _, data, bounds in words.text_blocks(batch.column("text")):
                rows, classes = [], []
                for row, grams in enumerate(_sets(data, bounds, width), first):
                    if len(grams) and wanted[(key := _class_of(grams)) % MARKS] and key not in seen:
                        seen.add(key)
                        rows.append(row)
                        classes.append(key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(classes, pa.int64()), batch.column("text").take(pa.array(rows, pa.int64()))],
                    names=["class", "text"])

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in words.text_blocks(batch.column("text")):
                sets = [grams.tobytes() for grams in _sets(data, bounds, width)]
                yield pa.RecordBatch.from_arrays([batch.column("class").slice(first, last - first), pa.array(sets, pa.binary())],
                                                 names=["class", "grams"])

    return run


def _linked(percent: int):
    """Keeps the pairs whose exact overlap reaches the likeness."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left_grams"), batch.column("right_grams")):
                x, y = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (left, right))
                shared = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LIKENESS_PERCENT,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups texts linked by 100 * shared n-grams >= percent * all n-grams of the two; A-Z count as a-z.

    Returns one row per input row: the id, n_shingles (distinct `width`-word n-grams; one for a shorter text) and
    component_id, the smallest id among all texts reachable over links. Null and empty texts have no n-grams and are
    linked with nothing, so they keep their own id. Repeated rows and repeated ids are rows like others; a null id
    never becomes a component_id unless the whole group has none.
    """
    texts = docs.select(F.col(id_column).alias("id"), words.as_bytes(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    crowded = crowded_buckets(texts.select("text"), width)
    members = frozen(texts.mapInArrow(
        _lead_columns(width, percent, crowded),
        f"id {id_type}, size long, class long, rare long, leading array<long>, parities array<long>"))

    entries = members.where("leading is not null").select(
        "class", "size", "rare", F.posexplode("leading").alias("at", "gram")).select(
        "gram", "class", "size", (F.col("rare") / F.col("size")).cast("float").alias("own"),
        F.when(F.col("at") >= F.col("rare"), F.pmod("class", F.lit(SALTS))).otherwise(-1).cast("byte").alias("salt"))
    part, first_of = Window.partitionBy("gram", "salt"), F.min(F.struct("own", "class"))
    blocks = entries.dropDuplicates(["gram", "salt", "class"]).withColumns(
        {"leader": first_of.over(part)["class"], "n": F.count("*").over(part)})
    blocks = frozen(blocks.where("n > 1 or salt >= 0").drop("n"))

    heads = blocks.where("salt >= 0 and class = leader").groupBy("gram").agg(first_of["class"].alias("leader"))
    shared = blocks.where("salt < 0").select("class", "size", "leader").union(
        blocks.where("salt >= 0").drop("leader").join(heads, "gram").select("class", "size", "leader"))
    shared = shared.where("class <> leader").groupBy("class", "leader").agg(F.count("*").alias("n"), F.min("size").alias("size"))
    first = shared.where(f"400 * n >= {100 - percent} * size").groupBy("class").agg(
        F.max_by("leader", F.struct("n", "leader")).alias("b")).select(F.col("class").alias("a"), "b")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs of classes (a, b) that are linked, by their whole sets."""
        pairs = frozen(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        sets = texts.select("text").mapInArrow(_classes_once(width, _marks(wanted)), "class long, text binary")
        sets = frozen(sets.dropDuplicates(["class"]).mapInArrow(_whole_sets(width), "class long, grams binary"))
        left = sets.select(F.col("class").alias("a"), F.col("grams").alias("left_grams"))
        right = sets.select(F.col("class").alias("b"), F.col("grams").alias("right_grams"))
        return frozen(pairs.join(left, "a").join(right, "b").select("a", "b", "left_grams", "right_grams").mapInArrow(
            _linked(percent), "a long, b long"))

    found = links(first)
    group = connected_components(found).withColumnsRenamed({"node": "class"})
    placed = blocks.select("gram", "class", "size").join(group, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    main = placed.groupBy("gram", "component").agg(F.count("*").alias("n")).groupBy("gram").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    parities = members.where("leading is not null").select("class", "parities").dropDuplicates(["class"])
    open_blocks = frozen(placed.join(main.drop("parts"), "gram").join(parities, "class"))
    apart = open_blocks.where("component <> main").select(
        "gram", F.col("class").alias("x"), F.col("size").alias("x_size"), F.col("component").alias("x_group"),
        F.col("parities").alias("x_parities"))
    differing = " + ".join(f"bit_count(parities[{i}] ^ x_parities[{i}])" for i in range(PARITY_BITS // 64))
    # two classes outside the main group meet in both orders, others in one
    met = apart.join(open_blocks, "gram").where(
        f"component <> x_group and 100 * least(size, x_size) >= {percent} * greatest(size, x_size)"
        f" and {100 + percent} * (size + x_size - ({differing})) >= {2 * percent} * (size + x_size)").groupBy(
        F.greatest("class", "x").alias("a"), F.least("class", "x").alias("b")).agg(
        F.sum(F.when(F.col("component") == F.col("main"), 2).otherwise(1)).alias("halves"),
        F.max(F.greatest("size", "x_size")).alias("large"), F.max(F.least("size", "x_size")).alias("small"))
    behind = f"(large * {percent} + 99) div 100 - 1"
    second = met.where(f"({100 + percent}) * (halves / 2 + {behind}) >= {percent} * (large + small)").select("a", "b")
    group = connected_components(found.union(links(second))).withColumnsRenamed({"node": "class"})

    lowest = members.where("size > 0").groupBy("class").agg(F.min("id").alias("low")).join(group, "class", "left")
    lowest = frozen(lowest.withColumn("component", F.coalesce("component", "class")))
    named = lowest.join(lowest.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    return members.select("id", "size", "class").join(named.select("class", "component_id"), "class", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the group of near copies each belongs to (five-word shingles, likeness of 0.8 or more)."""
    return similar_groups(words.read_documents(spark, source_dir))
