"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted by k-means over all vectors, exactly, in whole numbers. The vectors of a batch are arranged, part by
part, in a tree of balls that keep the sum and the count of their points. To assign them, the list of all entries starts at
the root and loses, from ball to ball, those that cannot be nearest to any point inside. A ball left with one entry goes to
it as a whole, with its sum and count; only the points of the last undecided balls are compared one by one.

The trees are built from the middle: points are dealt to about as many anchors as each then has points, each new anchor being
the point farthest from its own; the anchors' balls are joined upwards by nearness and split downwards the same way. They
are written once and serve all rounds.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.frozen import frozen

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 23  # of a whole-number component: squared distances are then exact as floats
TREE_POINTS = 4096
LEAF_POINTS = 24


class Tree(NamedTuple):
    """Balls in arrays, the root first; the points of a ball lie together in `order`, from `first` to `end`.

    Points are whole numbers small enough to be kept as 32-bit floats.
    """

    points: np.ndarray
    order: np.ndarray
    radii: np.ndarray
    sums: np.ndarray
    first: np.ndarray
    end: np.ndarray
    children: np.ndarray  # two of each ball, -1 for leaves

    def centres(self, balls: np.ndarray) -> np.ndarray:
        return self.sums[balls] / (self.end[balls] - self.first[balls])[:, None]


class Ball:
    """A ball while its tree is built."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None, children: tuple[Ball, Ball] | None = None):
        self.members, self.children = members, children
        if children:
            a, b = children
            self.count, self.sum = a.count + b.count, a.sum + b.sum
            self.centre = self.sum / self.count
            self.radius = max(np.linalg.norm(self.centre - c.centre) + c.radius for c in children)
        else:
            self.count, self.sum = len(members), points[members].sum(axis=0)
            self.centre = self.sum / self.count
            self.radius = np.sqrt(((points[members] - self.centre) ** 2).sum(axis=1).max())


def deal_to_anchors(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Splits points among anchors; a point can only leave an anchor that is nearer than twice its distance to the new one."""
    own, inside = np.zeros(len(members), dtype=np.int64), points[members]
    anchors, reach = [inside[0]], np.linalg.norm(inside - inside[0], axis=1)
    for number in range(1, int(np.ceil(np.sqrt(len(members))))):
        at = int(reach.argmax())
        if reach[at] == 0:
            break
        between = np.linalg.norm(np.array(anchors) - inside[at], axis=1)
        near = np.flatnonzero(reach * 2 > between[own])
        distance = np.linalg.norm(inside[near] - inside[at], axis=1)
        closer = distance < reach[near]
        own[near[closer]], reach[near[closer]] = number, distance[closer]
        anchors.append(inside[at])
    return [members[own == number] for number in range(len(anchors))]


def grow(points: np.ndarray, members: np.ndarray) -> Ball:
    """The tree over some points: from the anchors down to the leaves, then up to the root."""
    groups = deal_to_anchors(points, members) if len(members) > LEAF_POINTS else [members]
    if len(groups) == 1:
        return Ball(points, members)
    balls = [grow(points, group) for group in groups if len(group)]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    cost = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):  # joins the two whose common ball is smallest
        a, b = sorted(divmod(int(cost.argmin()), len(balls)))
        balls[a] = Ball(points, None, (balls[a], balls[b]))
        centres[a], radii[a] = balls[a].centre, balls[a].radius
        cost[b], cost[:, b] = np.inf, np.inf
        alive = np.isfinite(cost[a])
        cost[a, alive] = cost[alive, a] = (np.linalg.norm(centres - centres[a], axis=1) + radii + radii[a])[alive]
    return balls[a]


def plant(points: np.ndarray) -> Tree:
    """The tree of one part of a batch of vectors, in arrays."""
    balls, order, rows, begun = [grow(points, np.arange(len(points)))], [], [], 0
    stack = [(balls[0], -1, 0)]
    while stack:
        ball, parent, side = stack.pop()
        number = len(rows)
        rows.append([ball, begun, [-1, -1]])
        if parent >= 0:
            rows[parent][2][side] = number
        if ball.children:
            stack += [(ball.children[1], number, 1), (ball.children[0], number, 0)]
        else:
            order.append(ball.members)
            begun += ball.count
    found, first, children = zip(*rows)
    first = np.array(first)
    return Tree(points.astype(np.float32), np.concatenate(order), np.array([b.radius for b in found]),
                np.array([b.sum for b in found]), first, first + [b.count for b in found], np.array(children))


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls that one entry owns and that entry, then single points and their nearest entries (of equal ones the first)."""
    lengths = (entries ** 2).sum(axis=1)
    apart = np.sqrt(np.maximum(lengths[:, None] + lengths - 2 * entries @ entries.T, 0))
    balls, listed = np.zeros(1, dtype=np.int64), np.ones((1, len(entries)), dtype=bool)
    owned, owners, points, chosen = [], [], [], []
    while len(balls):
        centres = tree.centres(balls)
        squares = np.where(listed, (centres ** 2).sum(axis=1)[:, None] + lengths - 2 * centres @ entries.T, np.inf)
        best = squares.argmin(axis=1)
        least = squares[np.arange(len(balls)), best]
        # No point inside is nearer to an entry beyond this; the slack covers rounding and leaves ties undecided.
        slack = 1e-3 + 1e-9 * (least + lengths.max())
        listed = squares <= (least + slack)[:, None] + 2 * (tree.radii[balls] * (1 + 1e-9) + 1e-6)[:, None] * apart[best]
        single = listed.sum(axis=1) == 1
        owned.append(balls[single])
        owners.append(best[single])
        leaf = tree.children[balls, 0] < 0
        for at in np.flatnonzero(leaf & ~single):
            ball, some = balls[at], np.flatnonzero(listed[at])
            members = tree.order[tree.first[ball]:tree.end[ball]]
            points.append(members)
            chosen.append(some[(lengths[some] - 2 * tree.points[members] @ entries[some].T).argmin(axis=1)])
        down = ~leaf & ~single
        balls, listed = tree.children[balls[down]].ravel(), np.repeat(listed[down], 2, axis=0)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate(owned), np.concatenate(owners), np.concatenate([none, *points]), np.concatenate([none, *chosen])


def _plant_all(width: int, names: list[str]):
    """Turns batches of vectors into rows of up to TREE_POINTS vectors: their other columns and a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TREE_POINTS):
                part = batch.slice(start, TREE_POINTS)
                values = np.floor(part.column(len(names)).flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
                if np.abs(values).max() > LARGEST:
                    raise ValueError(f"a component is beyond {LARGEST // SCALE}")
                trees = [plant(np.ascontiguousarray(p)) for p in np.split(values.reshape(-1, width), PARTS, axis=1)]
                rows = pa.StructArray.from_arrays(part.columns[:-1], names=names)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows), pa.array([pickle.dumps(trees)], pa.binary())],
                    names=["rows", "trees"])

    return run


def _trees(batch: pa.RecordBatch) -> Iterator[list[Tree]]:
    for trees in batch.column("trees"):
        yield [tree._replace(points=tree.points.astype(np.float64)) for tree in pickle.loads(trees.as_py())]


def _sum_up(codebooks: list[np.ndarray]):
    """Adds up, for each part and entry, the count and the components of the points nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1)) for book in codebooks]
        for batch in batches:
            for trees in _trees(batch):
                for total, tree, book in zip(totals, trees, codebooks):
                    balls, owners, points, chosen = nearest(tree, book)
                    np.add.at(total, owners, np.column_stack((tree.end[balls] - tree.first[balls], tree.sums[balls])))
                    np.add.at(total, chosen, np.column_stack((np.ones(len(points)), tree.points[points])))
        for part, total in enumerate(totals):
            met = np.flatnonzero(total[:, 0])
            spots = np.arange(total.shape[1])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(met) * len(spots), part), pa.int32()), pa.array(np.repeat(met, len(spots)), pa.int32()),
                pa.array(np.tile(spots, len(met)), pa.int32()), pa.array(total[met].astype(np.int64).ravel())],
                names=["part", "entry", "spot", "total"])

    return run


def _encode(codebooks: list[np.ndarray], names: list[str], code_column: str, error_column: str):
    """Gives every vector its code and its squared distance to the entries named there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), _trees(batch)):
                codes = np.zeros((len(trees[0].points), PARTS), dtype=np.uint8)
                error = np.zeros(len(codes), dtype=np.int64)
                for part, (tree, book) in enumerate(zip(trees, codebooks)):
                    balls, owners, points, chosen = nearest(tree, book)
                    for first, end, owner in zip(tree.first[balls], tree.end[balls], owners):
                        codes[tree.order[first:end], part] = owner
                    codes[points, part] = chosen
                    error += ((tree.points - book[codes[:, part]]) ** 2).sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.values.flatten(), pa.array([code.tobytes().hex() for code in codes]), pa.array(error)],
                    names=[*names, code_column, error_column])

    return run


class Codes(NamedTuple):
    """The coded rows and the codebooks: an array of entries for each part."""

    rows: DataFrame
    codebooks: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all entries' components by part, entry and position."""
        return hashlib.sha256(",".join(str(int(x)) for book in self.codebooks for x in book.ravel()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     code_column: str = "code", error_column: str = "error") -> Codes:
    """Replaces vectors by codes of one byte (two hex digits) a part, with the squared distance to what the code stands for.

    Rows whose vector is null, empty or holds null, NaN or infinite components are left out; repeated rows are all kept.
    Components count in steps of 1/1024. The codebooks begin as the vectors with the smallest ids, and are smaller than 256
    entries if there are fewer vectors; of equally near entries the first one is taken. All vectors must have one length that
    divides by four, and components up to 8192, else the job fails. All other columns are kept.
    """
    names = [c for c in vectors.columns if c not in (vector_column, code_column, error_column)]
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(*names, vector_column).where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    seeds = np.array([row[0] for row in kept.orderBy(id_column, vector_column).limit(ENTRIES).select(vector_column).collect()])
    fields = [f for f in kept.schema.fields if f.name != vector_column]
    coded = T.StructType([*fields, T.StructField(code_column, T.StringType()), T.StructField(error_column, T.LongType())])
    if not len(seeds):
        return Codes(kept.sparkSession.createDataFrame([], coded), [])
    codebooks = np.split(np.floor(seeds.astype(np.float64) * SCALE), PARTS, axis=1)
    forest = frozen(kept.mapInArrow(_plant_all(seeds.shape[1], names), T.StructType([
        T.StructField("rows", T.ArrayType(T.StructType(fields))), T.StructField("trees", T.BinaryType())])))
    for _ in range(ROUNDS):
        totals = forest.select("trees").mapInArrow(_sum_up(codebooks), "part int, entry int, spot int, total long")
        sums = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in codebooks]
        for part, entry, spot, total in totals.groupBy("part", "entry", "spot").agg(F.sum("total")).collect():
            sums[part][entry, spot] = total
        codebooks = [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), book) for s, book in zip(sums, codebooks)]
        codebooks = [book.astype(np.float64) for book in codebooks]
    return Codes(forest.mapInArrow(_encode(codebooks, names, code_column, error_column), coded), codebooks)


def with_group_total(rows: DataFrame, group: str, value: str, out_column: str) -> DataFrame:
    """Adds the sum of `value` over the rows with the same `group` (nulls together).

    The totals are joined back instead of a window, so that adaptive execution can split the rows of a large group.
    """
    key = F.struct(group).alias("_key")
    return rows.select("*", key).join(rows.groupBy(key).agg(F.sum(value).alias(out_column)), "_key").drop("_key")


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, how far they are from them, also by label, and a digest of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    return with_group_total(frozen(found.rows), "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))
