"""Bulk load into an external database table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Rows per JDBC insert batch.
DEFAULT_BATCH_SIZE = 1000


def jdbc_reload(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE) -> int:
    """Truncate ``table`` and insert ``df``, then count the stored rows back.

    ``truncate`` keeps the table's definition and grants; each task inserts
    its partition in batches of ``batch_size`` rows.  The driver class and
    credentials come in ``properties`` (for example ``{"driver": ..., "user": ...}``).
    """
    props = dict(properties or {})
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=props))
    return df.sparkSession.read.jdbc(url, table, properties=props).count()
