"""Data-quality checks that stand in for database constraints.

Each check returns a small report DataFrame; :func:`enforce` turns a failing
report into an exception.  Checks run as their own actions, so the optimizer
cannot prune them away.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityCheckError(RuntimeError):
    """A data-quality check failed."""


# What a failed gate says, by check; the numbers are rows and date key.
GATE_ERRORS = ("DQ FAIL: watermark missing", "DQ FAIL: %d fact_orders rows for date_id=%d",
               "DQ FAIL: %d rows have NULL keys for date_id=%d")


def gate_error(mark: int | None, facts_on_date: int, null_keys: int) -> str | None:
    """The message of the first check that fails, if any."""
    if mark is None:
        return GATE_ERRORS[0]
    if not facts_on_date:
        return GATE_ERRORS[1] % (0, mark)
    return GATE_ERRORS[2] % (null_keys, mark) if null_keys else None


GATE_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("observed", T.LongType(), True),
    T.StructField("passed", T.BooleanType(), False),
])


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per required column: ``column_name, null_count, passed`` (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]))
    return counts.select(stacked.alias("r")).select(
        "r.column_name", "r.null_count", (F.col("r.null_count") == 0).alias("passed"))


def check_unique(df: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Keys occurring more than once (optionally among rows passing ``where``), with their counts."""
    rows = df.where(where) if where is not None else df
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, keys: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Child rows with a non-null key that matches no parent row."""
    pairs = dict(keys) if isinstance(keys, Mapping) else {k: k for k in keys}
    p = parent.select(*[F.col(pk).alias(f"_fk_{ck}") for ck, pk in pairs.items()]).distinct()
    cond = [child[ck] == p[f"_fk_{ck}"] for ck in pairs]
    not_null = F.lit(True)
    for ck in pairs:
        not_null = not_null & F.col(ck).isNotNull()
    return child.where(not_null).join(p, cond, "left_anti")


def check_intervals(dim: DataFrame, key: str, start_col: str = "effective_start",
                    end_col: str = "effective_end", current_col: str = "is_current") -> DataFrame:
    """Versions that break type-2 rules: an interval ending before it starts, an overlap
    with the key's previous version, or a key with other than one current version."""
    w = Window.partitionBy(key).orderBy(start_col, end_col)
    flagged = (dim
               .withColumn("_prev_end", F.lag(end_col).over(w))
               .withColumn("_currents", F.count_if(F.col(current_col)).over(Window.partitionBy(key))))
    bad = ((F.col(end_col) < F.col(start_col))
           | (F.col("_prev_end") > F.col(start_col))
           | (F.col("_currents") != 1))
    return flagged.where(bad).drop("_prev_end", "_currents")


def load_gate(fact: DataFrame, state: DataFrame, pipeline: str) -> DataFrame:
    """The post-load gate on the watermark date, three checks in order.

    1. ``watermark_exists``: the pipeline has a non-null watermark.
    2. ``facts_on_watermark_date``: facts exist with that date key.
    3. ``no_null_keys_on_watermark_date``: none of them lacks a customer or product key.

    A check after a failed one is reported with ``observed`` null and ``passed`` false.
    """
    spark = fact.sparkSession
    mark_row = state.where(F.col("pipeline_name") == pipeline).select("last_date_id").limit(1).collect()
    mark = mark_row[0][0] if mark_row else None
    rows: list[tuple] = [(1, "watermark_exists", 1 if mark is not None else 0, mark is not None)]
    if mark is None:
        rows += [(2, "facts_on_watermark_date", None, False), (3, "no_null_keys_on_watermark_date", None, False)]
    else:
        on_date = fact.where(F.col("date_id") == F.lit(mark))
        counts = on_date.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("customer_sk").isNull() | F.col("product_sk").isNull()).alias("bad"),
        ).collect()[0]
        ok2 = counts["n"] > 0
        rows.append((2, "facts_on_watermark_date", counts["n"], ok2))
        if ok2:
            rows.append((3, "no_null_keys_on_watermark_date", counts["bad"], counts["bad"] == 0))
        else:
            rows.append((3, "no_null_keys_on_watermark_date", None, False))
    return spark.createDataFrame(rows, GATE_SCHEMA)


def enforce(report: DataFrame, passed_col: str = "passed", what: str = "quality check") -> DataFrame:
    """Raise :class:`QualityCheckError` if any report row did not pass; else return the report."""
    failed = report.where(~F.col(passed_col)).limit(5).collect()
    if failed:
        raise QualityCheckError(f"{what} failed: {[r.asDict() for r in failed]}")
    return report


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise when a violations frame (such as :func:`check_unique` output) has rows."""
    sample = violations.limit(5).collect()
    if sample:
        raise QualityCheckError(f"{what}: {[r.asDict() for r in sample]}")


def table_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table name with its row count, all counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
