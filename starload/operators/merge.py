"""Insert-if-absent and upsert on plain DataFrames (no table format needed)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dedup import dedup_latest


class DuplicateKeyError(ValueError):
    """A source holds the same key more than once where that is not allowed."""


def first_duplicate_key(df: DataFrame, keys: Sequence[str]) -> dict | None:
    """One repeated key of ``df`` (as a dict), or None when keys are unique."""
    row = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).limit(1).collect())
    return row[0].asDict() if row else None


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     source_unique: bool = False) -> DataFrame:
    """Append source rows whose key is not in ``target``; stored rows always win.

    A key repeated in the source keeps its row with the greatest non-key
    columns, so the result is deterministic.  Pass ``source_unique`` when the
    source is known to hold each key once, to skip that shuffle.
    """
    keys = list(keys)
    others = [c for c in source.columns if c not in keys]
    if source_unique:
        one_per_key = source
    else:
        one_per_key = dedup_latest(source, keys, others) if others else source.dropDuplicates(keys)
    new_rows = one_per_key.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           check_unique: bool = True) -> DataFrame:
    """Insert new keys and overwrite only ``update_cols`` of stored keys.

    Other columns of a stored row keep their first values.  A key repeated in
    the source is an error (raised before anything is returned), because which
    version should win would otherwise be arbitrary.
    """
    keys = list(keys)
    if check_unique:
        dup = first_duplicate_key(source, keys)
        if dup is not None:
            raise DuplicateKeyError(f"source repeats key {dup}")
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*[F.col(c).alias(c if c in keys else f"_src_{c}") for c in source.columns]) \
        .withColumn("_in_source", F.lit(True))
    joined = t.join(s, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_source"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        elif c in source.columns:
            out.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_src_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
