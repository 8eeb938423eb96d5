"""Compact fingerprints of texts, whose likeness estimates how many word n-grams two texts share.

One-permutation MinHash: each n-gram is hashed once, the high bits choose a bin and the lowest hash of a bin stands
for it. An empty bin borrows the value of a filled bin, chosen at random for each empty bin and filled bin alike
(optimal densification), so short texts compare without bias. Only the low byte of each bin is kept; equal low bytes
by chance are corrected for when two fingerprints are compared. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import words
from starload.llm.frozen import frozen
from starload.operators.numbering import number_rows

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
CHANCE = 1 / 256  # that the low bytes of two different values agree


def add_fingerprint(rows: DataFrame, text_column: str, name: str) -> DataFrame:
    """Adds the fingerprint of a text as 2 * BINS lowercase hex digits.

    Words are split at spaces and control characters 0x09-0x0D and compared as they are. A text of fewer words than
    an n-gram has one for its whole sequence; null, empty and blank texts share one fingerprint. Equal texts have
    equal fingerprints.
    """
    width = SHINGLE_WORDS
    bare = F.btrim(F.coalesce(text_column, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    hashed = F.transform(F.split(bare, "[\\x20\\x09-\\x0D]+"), lambda w: F.xxhash64(w))
    step = rows.withColumn("_w", F.when(bare == "", F.array().cast("array<bigint>")).otherwise(hashed))
    grams = F.when(F.size("_w") >= width, F.transform(
        F.slice("_w", 1, F.greatest(F.size("_w") - width + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get("_w", i + k) for k in range(1, width)]))).otherwise(F.array(F.xxhash64("_w")))
    step = step.withColumn("_h", F.sort_array(grams))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    step = step.withColumn("_f", F.filter(
        "_h", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_h", F.greatest(i - 1, F.lit(0)))))))
    nearest = lambda j: F.array_min(F.transform(
        "_f", lambda h: F.struct(F.xxhash64(j, bin_of(h)).alias("rank"), h.alias("value"))))["value"]
    in_bin = lambda j, h: F.struct(j.alias("bin"), h.bitwiseAND(F.lit(255)).alias("byte"))
    bins = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    empty = F.array_except(bins, F.transform("_f", bin_of))
    step = step.withColumn("_v", F.sort_array(F.concat(
        F.transform("_f", lambda h: in_bin(bin_of(h), h)), F.transform(empty, lambda j: in_bin(j, nearest(j))))))
    low_byte = lambda v: F.lpad(F.lower(F.hex(v["byte"])), 2, "0")
    return step.withColumn(name, F.array_join(F.transform("_v", low_byte), "")).drop("_w", "_h", "_f", "_v")


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the n-grams behind two fingerprints; null if one is null."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: (
        F.substring(left, 2 * i + 1, F.lit(2)) == F.substring(right, 2 * i + 1, F.lit(2)))))
    share = (same / F.lit(float(BINS)) - CHANCE) / (1 - CHANCE)
    return F.when(left.isNotNull() & right.isNotNull(), F.greatest(share, F.lit(0.0)))


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints each text, the next text by id, and an edited text made of the two.

    The edited text is the text with its last quarter (rounded down, in code points) replaced by as much of the start
    of the next one; the text with the greatest id is followed by the first. Returns one row per input row: the id,
    n_chars, edited, fingerprint, edited_fingerprint, near_edited and near_next (likeness of the fingerprint to that
    of the edited and of the next text).

    A null text counts as empty and a null id comes first. Equal ids are ordered by a hash of their texts. Rows that
    repeat id and text are one text here, so each copy gets the same result. A single text follows itself.
    """
    text = F.coalesce(text_column, F.lit(""))
    base = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).alias("row"), text.alias("text"))
    as_hex = lambda packed: F.lower(F.hex(packed))
    # Fingerprints are worked out once and kept without the texts, since numbering and both neighbours read them. They
    # travel as bytes, which are half as long as their digits.
    printed = frozen(add_fingerprint(base, "text", "fingerprint").select(
        "row", F.char_length("text").alias("n_chars"), F.unhex("fingerprint").alias("packed")).distinct())
    order = number_rows(printed, ["row"], "place")
    last = order.agg(F.max("place")).first()[0] or 1
    wanted = order.select(F.when(F.col("place") == last, 1).otherwise(F.col("place") + 1).alias("place"),
                          F.col("row").alias("for_row"), F.floor(F.col("n_chars") / 4).cast("int").alias("taken"),
                          F.col("packed").alias("own"))
    wanted = order.join(wanted, "place").withColumns({"left": as_hex("own"), "right": as_hex("packed")}).select(
        F.col("row").alias("next_row"), "for_row", "taken", "own", likeness(F.col("left"), F.col("right")).alias("near_next"))

    # Copies of a row give the same head. They are merged by the column of the next join, so heads are dealt once.
    heads = base.join(wanted, F.col("row") == F.col("next_row")).groupBy("for_row").agg(
        *(F.first(c).alias(c) for c in ("taken", "own", "near_next")), F.first(F.expr("left(text, taken)")).alias("head"))
    both = base.join(heads, F.col("row") == F.col("for_row")).withColumn("n_chars", F.char_length("text").cast("long"))
    both = both.withColumns({"edited": F.expr("concat(left(text, cast(n_chars - taken as int)), head)"),
                             "fingerprint": as_hex("own")})
    return add_fingerprint(both, "edited", "edited_fingerprint").select(
        F.col("row.id").alias(id_column), "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), "near_next")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited form of itself and to the next document."""
    return compare_with_next(words.read_documents(spark, source_dir)).withColumn(
        "edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
