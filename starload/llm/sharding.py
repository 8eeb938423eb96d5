"""Uniform random shuffle of a table into shards of exact size.

A uniform shuffle sends a random number of rows from each part of the input to each shard. Those numbers follow a
multivariate hypergeometric law, so they can be drawn first, as one small matrix whose rows add up to the parts and
whose columns add up to the shards. Each part then orders its rows at random and deals them out by its row of the
matrix; each shard orders what it got at random once more. No row needs to know of any other part.

Random orders come from hashes of row numbers that are frozen in a checkpoint, so a recomputed task gives the same
rows to the same shards. Positions inside parts and shards of any size are counted in slices, never in one task.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm import words
from starload.llm.frozen import frozen

SHARDS = 40
PARTS = 256  # rows of the matrix; more input partitions than that share parts
SLICE_ROWS = 500_000
ROW_COST = 16  # bytes counted for a row besides its text


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` items taken from good + bad are good, by inversion around the mode, for any size."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    total = good + bad
    spread = int(14 * (draws * (good / total) * (bad / total)) ** 0.5) + 60
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    chance = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(chance, rng.random() * chance[-1]), len(k) - 1)])


def communication_matrix(parts: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Random counts of rows from each part to each shard, as a uniform shuffle would give them.

    The sums over a row and over a column are exactly `parts` and `shards`, whose totals must agree.
    """
    rng, room = np.random.default_rng(seed), list(shards)
    matrix = np.zeros((len(parts), len(shards)), dtype=np.int64)
    for i, rows in enumerate(parts):
        left, total = rows, sum(room)
        for j, free in enumerate(room):
            total -= free
            matrix[i, j] = _hypergeometric(rng, free, total, left)
            left -= matrix[i, j]
        room = [free - int(sent) for free, sent in zip(room, matrix[i])]
    return matrix


def _ranked(rows: DataFrame, group: str, order: str, slices: int, out: str) -> DataFrame:
    """Numbers the rows of each group from 0 in an order that the hash `order` decides, slice by slice."""
    sliced = rows.withColumn("_slice", F.pmod(order, F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_n"))
    offsets = counts.select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(order, "_row"))
    return sliced.join(offsets, [group, "_slice"]).withColumn(out, F.col("_before") + place - 1).drop("_slice", "_before")


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (position in the shard, from 0) to the rows, uniformly at random.

    Shard sizes differ by one at most. Every row is placed, whatever its contents; columns already named `shard` or
    `slot` are replaced. Names that begin with an underscore are used on the way and must not occur in `rows`. An
    empty table stays empty.
    """
    numbered = frozen(rows.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.pmod(F.shiftright("_row", 33), F.lit(PARTS)))
    sizes = {r["_part"]: r["n"] for r in numbered.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    matrix = communication_matrix(
        [sizes[p] for p in sorted(sizes)], [total // shards + (s < total % shards) for s in range(shards)], seed)
    plan = json.dumps([{"p": p, "ends": ends} for p, ends in zip(sorted(sizes), np.cumsum(matrix, axis=1).tolist())])
    bounds = rows.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(plan), "array<struct<p: bigint, ends: array<bigint>>>"))).withColumnRenamed("p", "_part")

    numbered = numbered.withColumn("_key", F.xxhash64(F.lit(2 * seed), "_row"))
    slices = max(1, -(-max(sizes.values(), default=0) // SLICE_ROWS))
    placed = _ranked(numbered, "_part", "_key", slices, "_rank").join(F.broadcast(bounds), "_part")
    placed = placed.withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("_rank"))))
    placed = placed.drop("ends", "_part", "_rank").withColumn("_key", F.xxhash64(F.lit(2 * seed + 1), "_row"))
    return _ranked(placed, "shard", "_key", max(1, -(-total // (shards * SLICE_ROWS))), "slot").drop("_key", "_row")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, in uniformly random order, with size and checksum of each."""
    docs = words.read_documents(spark, source_dir).select(
        "doc_id", (F.octet_length(words.as_bytes("text")) + F.lit(ROW_COST)).cast("long").alias("size"),
        F.crc32(words.as_bytes("text")).alias("text_crc32"), F.lit("rows").alias("law"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
