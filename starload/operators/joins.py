"""Joins of the warehouse: key resolution, change detection, as-of and star joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows up to which a narrow dimension (a natural and a surrogate key) is sent whole to every executor: some 100 MB.
SMALL_DIMENSION_ROWS = 1_500_000


def beside_rows(dim: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> DataFrame:
    """A narrow dimension, marked for broadcast while it has at most ``max_rows`` rows.

    Joining it then moves none of the many rows on the other side.  A larger one is joined as the optimizer sees fit.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def same_values(left: DataFrame | str, right: DataFrame | str, columns: Sequence[str]) -> Column:
    """Null-safe equality of every column (null equals only null)."""
    def ref(side, c):
        return side[c] if isinstance(side, DataFrame) else F.col(f"{side}.{c}")
    cond = F.lit(True)
    for c in columns:
        cond = cond & ref(left, c).eqNullSafe(ref(right, c))
    return cond


@dataclass(frozen=True)
class KeyLookup:
    """Swap ``natural_col`` of the facts for ``surrogate_col`` of ``dim`` (matched on ``dim_natural_col``)."""
    dim: DataFrame
    natural_col: str
    dim_natural_col: str
    surrogate_col: str


def resolve_keys(df: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Inner equi-joins replacing natural keys by surrogate keys; unknown keys drop the row.

    Join strategy is left to the optimizer: adaptive execution broadcasts a
    dimension whose runtime size is under the broadcast threshold and splits
    skewed partitions of a sort-merge join otherwise.
    """
    out = df
    for lk in lookups:
        dim = lk.dim.select(F.col(lk.dim_natural_col).alias("_nk"), F.col(lk.surrogate_col))
        out = out.join(dim, out[lk.natural_col] == dim["_nk"], "inner").drop("_nk")
    return out


def changed_rows(current: DataFrame, updates: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Updates whose key has a current row that differs in any tracked column (semi join)."""
    c = current.select(*keys, *[F.col(t).alias(f"_cur_{t}") for t in tracked])
    cond = [updates[k] == c[k] for k in keys]
    differs = ~F.lit(True)
    for t in tracked:
        differs = differs | ~updates[t].eqNullSafe(c[f"_cur_{t}"])
    return updates.join(c, cond + [differs], "left_semi")


def new_keys(updates: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Updates whose key has no current row (anti join)."""
    return updates.join(current.select(*keys), list(keys), "left_anti")


def pair_lookup(left: DataFrame, left_pred: Column, right: DataFrame, right_pred: Column) -> DataFrame:
    """Pair the rows of each side that pass their own filter.

    Meant for looking up the keys of one seed fact: each predicate selects a
    single natural key of a dimension whose natural key is unique, so each
    side holds at most one row and the pairing is a one-row join.
    """
    lhs = left.where(left_pred).withColumn("_pair", F.lit(1))
    rhs = right.where(right_pred).withColumn("_pair", F.lit(1))
    return lhs.join(rhs, "_pair").drop("_pair")


def asof_lookup(df: DataFrame, dim: DataFrame, df_key: str, dim_key: str, time: Column,
                start_col: str = "effective_start", end_col: str | None = "effective_end",
                take: Sequence[str] = ("customer_sk",)) -> DataFrame:
    """Adds the columns ``take`` of the version valid at ``time``: the last one of the key with ``start <= time < end``.

    Rows and versions are put in one line by time, and the last version is carried forward, so the work grows with rows
    plus versions and not with their product.  A key's line is cut into months, each of which starts with the last
    version of the months before it, so a very frequent key is spread over many tasks.  Without ``end_col`` a version
    lasts until the next one; of several with the same start, the greatest (end first, then ``take``) counts.  Rows
    without a key, a time or a valid version keep nulls.
    """
    moment = lambda at: at.cast("timestamp_ntz")
    end = F.col(end_col) if end_col else F.lit(None)
    versions = dim.where(F.col(start_col).isNotNull()).select(
        F.col(dim_key).alias("_key"), moment(F.col(start_col)).alias("_at"),
        F.struct(moment(F.col(start_col)).alias("start"), moment(end).alias("end"), F.struct(*take).alias("taken")).alias("_version"))
    rows = df.select(F.col(df_key).alias("_key"), moment(time).alias("_at"), F.struct(*df.columns).alias("_row"))
    # Rows that can't match have no month; their source partition spreads them.
    month = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.year("_at") * 12 + F.month("_at")).otherwise(
        -F.spark_partition_id())
    events = versions.unionByName(rows, allowMissingColumns=True).withColumn("_month", month)

    months = events.groupBy("_key", "_month").agg(F.max("_version").alias("_version"))
    earlier = F.last("_version", ignorenulls=True).over(
        Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1))
    carried = months.where(F.col("_key").isNotNull()).select("_key", "_month", earlier.alias("_carried"))

    in_line = Window.partitionBy("_key", "_month").orderBy("_at", F.col("_row").isNotNull(), "_version").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    met = events.withColumn("_met", F.last("_version", ignorenulls=True).over(in_line)).where(F.col("_row").isNotNull())
    found = met.join(carried, ["_key", "_month"], "left").withColumn("_found", F.coalesce("_met", "_carried"))
    valid = F.col("_found.end").isNull() | (F.col("_at") < F.col("_found.end"))
    return found.select("_row.*", *(F.when(valid, F.col(f"_found.taken.{c}")).alias(c) for c in take))


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join facts to each (dimension, surrogate key) pair; no current-row filter,
    so a fact keeps the dimension version it was loaded with."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out
