"""CSV records from landed line tables (one row per physical line of a file).

Files are stored as rows ``(file_name, line_no, line)``.  Rebuilding records
needs to know where each record starts: a line starts one exactly when the
lines before it in the file hold an even number of double quotes (a quoted
field may span lines).  That is a running sum per file; to keep no file in a
single task it is computed in two levels -- within fixed-size chunks of line
numbers, and over the per-chunk totals of the file -- so every window holds
at most ``chunk_lines`` rows or one row per chunk.

Fields are then split with one regular expression (quoted fields may hold
commas, doubled quotes and line breaks) and bound to columns by the header
record's names.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A field after its comma: either double-quoted (inner quotes doubled, line breaks allowed) or
# any run of characters up to the next comma.  Possessive, so long fields need no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
BYTE_ORDER_MARK = "﻿"
DEFAULT_CHUNK_LINES = 65536


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a final carriage return of every line and a byte-order mark before the header."""
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    return lines.select("file_name", "line_no", text.alias("line"))


def _quote_parity(line: Column) -> Column:
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2).cast("int")


def record_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Each line with ``record_no``: the line number where its record starts."""
    chunked = clean_lines(lines).withColumn("_chunk", F.floor((F.col("line_no") - 1) / chunk_lines)) \
        .withColumn("_q", _quote_parity(F.col("line")))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    before_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunked.groupBy("file_name", "_chunk").agg(F.sum("_q").alias("_chunk_q"))
    over_chunks = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunks.select("file_name", "_chunk",
                                 F.coalesce(F.sum("_chunk_q").over(over_chunks), F.lit(0)).alias("_chunk_before"))
    marked = (chunked.join(chunk_prefix, ["file_name", "_chunk"])
              .withColumn("_before", F.col("_chunk_before") + F.coalesce(F.sum("_q").over(before_in_chunk), F.lit(0)))
              .withColumn("_starts", (F.col("_before") % 2) == 0))
    marked = marked.withColumn("_start_in_chunk",
                               F.max(F.when(F.col("_starts"), F.col("line_no"))).over(upto_in_chunk))
    last_start = marked.groupBy("file_name", "_chunk").agg(
        F.max(F.when(F.col("_starts"), F.col("line_no"))).alias("_chunk_last_start"))
    carried = last_start.select("file_name", "_chunk",
                                F.max("_chunk_last_start").over(over_chunks).alias("_carried_start"))
    return (marked.join(carried, ["file_name", "_chunk"])
            .select("file_name", "line_no", "line",
                    F.coalesce("_start_in_chunk", "_carried_start").alias("record_no")))


def csv_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per CSV record: ``file_name, line_no`` (first line), ``raw`` (lines joined by
    ``\\n``) and ``fields`` (unquoted values; an empty field is the empty string)."""
    recs = record_lines(lines, chunk_lines).groupBy("file_name", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    raw = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return recs.select("file_name", F.col("record_no").alias("line_no"), raw.alias("raw")) \
        .withColumn("fields", split_fields(F.col("raw")))


def split_fields(record: Column) -> Column:
    """Array of a record's field values in the common CSV dialect."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def bind_header(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data records with ``columns`` taken by header name (line 1 of each file).

    A missing field gives null, extra fields are ignored, a header-only file
    gives no rows.
    """
    headers = records.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("_header"))
    data = records.where(F.col("line_no") > 1).join(headers, "file_name")
    picked = []
    for c in columns:
        idx = F.array_position("_header", c)
        picked.append(F.when((idx > 0) & (idx <= F.size("fields")), F.element_at("fields", idx.cast("int")))
                      .alias(c))
    return data.select("file_name", "line_no", "raw", F.size("fields").alias("field_count"), *picked)


def landed_files(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``."""
    return lines.where(F.col("file_name").startswith(prefix))
