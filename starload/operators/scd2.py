"""Type-2 slowly changing dimension (history kept as validity intervals).

Two forms produce the same versions:

* :func:`scd2_apply` applies one staged batch to a stored dimension -- the
  daily job.
* :func:`history_versions` builds the whole history from every staged batch
  at once -- the backfill.  Because a key's current version always carries
  the values of the key's last accepted staged row, "does this batch open a
  version?" is a comparison with the previous accepted row (``lag``), and the
  validity intervals follow from the next opened version (``lead``).  Windows
  are partitioned by natural key and hold one row per batch that mentions the
  key, so no task ever sees more than the number of batches for one key.

Surrogate keys are ``previous maximum + rank of the natural key`` within a
batch, which over many batches is one global numbering ordered by
(batch, natural key); :func:`starload.operators.numbering.number_rows` does it
without a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.dedup import dedup_latest
from starload.operators.numbering import number_rows

# End of an open validity interval.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)

# Customer attributes whose change opens a new version.
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "country"]

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_sk", T.LongType(), False),
    T.StructField("customer_nk", T.StringType(), False),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("last_name", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("effective_start", T.TimestampNTZType(), False),
    T.StructField("effective_end", T.TimestampNTZType(), False),
    T.StructField("is_current", T.BooleanType(), False),
])
DIM_CUSTOMER_COLUMNS = DIM_CUSTOMER_SCHEMA.fieldNames()

VALIDITY = ["effective_start", "effective_end", "is_current"]


class Scd2Error(ValueError):
    """A batch cannot be applied (its time precedes a current version's start)."""


def _same(a: Column, b: Column, fields: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def stage_batches(updates: DataFrame, key: str, tracked: Sequence[str],
                  batch_col: str = "batch_date") -> DataFrame:
    """One row per (batch, key): the staged values and whether the batch's rows conflict.

    Identical rows count once; a key with differing rows in a batch is a
    conflict and is skipped for that batch.  ``min``/``max`` of the value
    struct decide this in one partially-aggregated pass: they are equal
    exactly when all rows agree.
    """
    packed = F.struct(*tracked)
    g = updates.groupBy(batch_col, key).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    return g.select(batch_col, key, *[F.col(f"_lo.{t}").alias(t) for t in tracked],
                    (~_same(F.col("_lo"), F.col("_hi"), tracked)).alias("_conflict"))


def batch_times(updates: DataFrame, batch_col: str = "batch_date", time_col: str = "staged_at") -> DataFrame:
    """Each batch's as-of time: its greatest staging time (one row per batch)."""
    return updates.groupBy(batch_col).agg(F.max(time_col).alias("_as_of"))


def classify_staged(updates: DataFrame, key: str, tracked: Sequence[str],
                    batch_col: str = "batch_date", time_col: str = "staged_at") -> DataFrame:
    """What applying the batches in order does with each staged (batch, key).

    ``_action`` is ``skipped`` (conflicting rows), ``unchanged`` (equals the
    current version), ``changed`` (closes the current version and opens one) or
    ``new`` (opens the key's first version).  ``_as_of`` is the batch time.
    """
    staged = stage_batches(updates, key, tracked, batch_col)
    times = batch_times(updates, batch_col, time_col)
    accepted = staged.where(~F.col("_conflict"))
    w = Window.partitionBy(key).orderBy(batch_col)
    prev = F.lag(F.struct(*tracked)).over(w)
    marked = accepted.withColumn("_prev", prev).select(
        batch_col, key, *tracked,
        F.when(F.col("_prev").isNull(), F.lit("new"))
        .when(_same(F.col("_prev"), F.struct(*tracked), tracked), F.lit("unchanged"))
        .otherwise(F.lit("changed")).alias("_action"))
    skipped = staged.where(F.col("_conflict")).select(
        batch_col, key, *tracked, F.lit("skipped").alias("_action"))
    # One row per batch date: bounded by the calendar, not by the data volume.
    return marked.unionByName(skipped).join(F.broadcast(times), batch_col)


def history_versions(updates: DataFrame, key: str = "customer_nk", tracked: Sequence[str] = CUSTOMER_TRACKED,
                     sk_col: str = "customer_sk", batch_col: str = "batch_date", time_col: str = "staged_at",
                     start_sk: int = 0, keep_batches: bool = False) -> DataFrame:
    """Every version produced by applying all staged batches in ascending batch order.

    With ``keep_batches`` the result also has ``_open_batch`` (batch that
    opened the version) and ``_close_batch`` (batch that closed it, null while
    current), which lets loads pick the version current at any batch.
    """
    versions = opened_versions(updates, key, tracked, batch_col, time_col)
    numbered = number_rows(versions, ["_open_batch", key], sk_col, start=start_sk)
    cols = [sk_col, key, *tracked, *VALIDITY] + (["_open_batch", "_close_batch"] if keep_batches else [])
    return numbered.select(*cols)


def opened_versions(updates: DataFrame, key: str, tracked: Sequence[str], batch_col: str = "batch_date",
                    time_col: str = "staged_at") -> DataFrame:
    """The versions of :func:`history_versions`, with their batches but without surrogate keys."""
    acts = classify_staged(updates, key, tracked, batch_col, time_col)
    opened = acts.where(F.col("_action").isin("new", "changed"))
    w = Window.partitionBy(key).orderBy(batch_col)
    return opened.select(
        key, *tracked,
        F.col("_as_of").alias("effective_start"),
        F.coalesce(F.lead("_as_of").over(w), F.lit(OPEN_END)).alias("effective_end"),
        F.lead(batch_col).over(w).isNull().alias("is_current"),
        F.col(batch_col).alias("_open_batch"),
        F.lead(batch_col).over(w).alias("_close_batch"),
    )


def extend_history(versions: DataFrame, updates: DataFrame, key: str = "customer_nk",
                   tracked: Sequence[str] = CUSTOMER_TRACKED, sk_col: str = "customer_sk",
                   batch_col: str = "batch_date", time_col: str = "staged_at") -> DataFrame:
    """Apply any number of new batches, in order, to stored versions (with their batches) in one job.

    Each key's current version takes part as the row before its first new one, so it is closed or kept as
    applying the batches one by one would.  New versions are numbered after the stored maximum, by batch and key.
    Raises :class:`Scd2Error` if a batch is not newer than a current version that it names.
    """
    current = versions.where(F.col("is_current"))
    named = updates.select(key, F.col(batch_col).alias("_batch")).join(current.select(key, "_open_batch"), key)
    old = named.where(F.col("_batch") <= F.col("_open_batch")).limit(1).collect()
    if old:
        raise Scd2Error(f"batch {old[0]['_batch']} is not newer than the current version of {old[0][key]}")
    before = current.select(key, *tracked, F.col("effective_start").alias(time_col), F.col("_open_batch").alias(batch_col))
    # A stored batch keeps its own time: its rows carry it as their staging time.
    chain = opened_versions(before.unionByName(updates.select(*before.columns)), key, tracked, batch_col, time_col)
    stored = current.select(key, "_open_batch")
    opened = number_rows(chain.join(stored, [key, "_open_batch"], "left_anti"), ["_open_batch", key], sk_col,
                         start=versions.agg(F.max(sk_col)).collect()[0][0] or 0)
    ends = [*VALIDITY[1:], "_close_batch"]
    closed = current.drop(*ends).join(chain.select(key, "_open_batch", *ends), [key, "_open_batch"])
    return versions.where(~F.col("is_current")).unionByName(closed).unionByName(opened.select(*versions.columns))


def current_at_batch(versions: DataFrame, batch: Column) -> Column:
    """Condition: the version (with ``_open_batch``/``_close_batch``) is current once
    customer batches up to ``batch`` have been applied."""
    return (F.col("_open_batch") <= batch) & (F.col("_close_batch").isNull() | (F.col("_close_batch") > batch))


@dataclass
class Scd2Change:
    """Result of applying one batch: the new dimension and what changed."""
    dimension: DataFrame
    closed: DataFrame
    opened: DataFrame
    skipped: DataFrame


def scd2_apply(dim: DataFrame, batch: DataFrame, as_of: dt.datetime, key: str = "customer_nk",
               tracked: Sequence[str] = CUSTOMER_TRACKED, sk_col: str = "customer_sk") -> Scd2Change:
    """Apply one staged batch: close changed current versions, open versions for changed and new keys.

    Unchanged and unmentioned keys are left alone and nothing is deleted.  Keys
    with conflicting rows in the batch are skipped (returned in ``skipped``).
    Raises :class:`Scd2Error` if ``as_of`` precedes the start of a version it
    would close.  Reapplying the same batch changes nothing.
    """
    staged = stage_batches(batch.withColumn("_one_batch", F.lit(0)), key, tracked, "_one_batch")
    accepted = staged.where(~F.col("_conflict")).drop("_one_batch", "_conflict")
    skipped = staged.where(F.col("_conflict")).select(key)
    current = dim.where(F.col("is_current")).select(
        key, F.col(sk_col).alias("_cur_sk"), F.col("effective_start").alias("_cur_start"),
        *[F.col(t).alias(f"_cur_{t}") for t in tracked])
    joined = accepted.join(current, key, "left")
    unchanged = F.lit(True)
    for t in tracked:
        unchanged = unchanged & F.col(t).eqNullSafe(F.col(f"_cur_{t}"))
    action = (F.when(F.col("_cur_sk").isNull(), F.lit("new"))
              .when(unchanged, F.lit("unchanged")).otherwise(F.lit("changed")))
    acted = joined.withColumn("_action", action)
    changed = acted.where(F.col("_action") == "changed")

    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    too_early = changed.where(F.col("_cur_start") > as_of_lit).select(key).limit(1).collect()
    if too_early:
        raise Scd2Error(f"as_of {as_of} precedes the current version of {too_early[0][0]}")

    max_sk = dim.agg(F.max(sk_col)).collect()[0][0] or 0
    to_open = acted.where(F.col("_action").isin("new", "changed")).select(
        key, *tracked, as_of_lit.alias("effective_start"), F.lit(OPEN_END).alias("effective_end"),
        F.lit(True).alias("is_current"))
    opened = number_rows(to_open, [key], sk_col, start=max_sk).select(*dim.columns)

    closing = changed.select(F.col("_cur_sk").alias(sk_col), F.lit(True).alias("_close"))
    marked = dim.join(closing, sk_col, "left")
    is_closed = F.coalesce(F.col("_close"), F.lit(False))
    updated = marked.select(*[
        F.when(is_closed, as_of_lit).otherwise(F.col(c)).alias(c) if c == "effective_end" else
        F.when(is_closed, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current" else F.col(c)
        for c in dim.columns])
    closed = updated.join(closing.select(sk_col), sk_col, "left_semi").select(*dim.columns)
    return Scd2Change(updated.unionByName(opened), closed, opened, skipped)


def scd2_seed(dim: DataFrame, rows: DataFrame, as_of: dt.datetime, key: str = "customer_nk",
              tracked: Sequence[str] = CUSTOMER_TRACKED, sk_col: str = "customer_sk",
              recency: Sequence[str] = ("staged_at",)) -> DataFrame:
    """Open a version only for keys with no current row; changed attributes are ignored.

    A key with several rows takes the greatest by ``recency`` then by the
    tracked values (nulls lowest).  New keys are numbered after the stored
    maximum in natural-key order.
    """
    one = dedup_latest(rows.select(key, *recency, *tracked), [key], [*recency, *tracked])
    fresh = one.join(dim.where(F.col("is_current")).select(key), key, "left_anti").select(
        key, *tracked, F.lit(as_of).cast("timestamp_ntz").alias("effective_start"),
        F.lit(OPEN_END).alias("effective_end"), F.lit(True).alias("is_current"))
    max_sk = dim.agg(F.max(sk_col)).collect()[0][0] or 0
    return dim.unionByName(number_rows(fresh, [key], sk_col, start=max_sk).select(*dim.columns))
