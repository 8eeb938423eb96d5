"""Language identification for texts that may mix languages.

Each language has a profile: how likely each letter trigram (hashed, as bytes) is in its texts. A text is seen as a
mixture of the profiles. Expectation-maximisation finds the proportions that make its trigrams most likely. Languages
join the mixture one by one, while each raises the likelihood by more than a penalty that grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import words

CELLS = 1 << 14
ROUNDS = 12
UNKNOWN = "und"
FOLDS = 5

FOLDED = np.full(256, 32, dtype=np.uint32)  # letters as they are but folded, everything else as a space
FOLDED[words.IS_LETTER] = np.flatnonzero(words.IS_LETTER)
FOLDED[65:91] += 32


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training: the checksum of its id, as text, is divisible by FOLDS."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """The hashed cells of the trigrams around the letters of a text, which has a blank on both sides."""
    folded = np.full(len(data) + 2, 32, np.uint32)
    folded[1:-1] = FOLDED[data]
    code = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    code = code[folded[1:-1] != 32]
    return ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, last, data, bounds in words.text_blocks(batch.column("text")):
            for lang, a, b in zip(langs[first:last], bounds[:-1], bounds[1:]):
                counts[lang] = counts.get(lang, 0) + np.bincount(trigram_cells(data[a:b]), minlength=CELLS)
    for lang, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(found[at])],
            names=["lang", "cell", "n"])


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of labelled texts, and per trigram cell its probability in each, from all given rows.

    Rows without a language are skipped. Only sums per language and cell reach the driver.
    """
    texts = docs.where(F.col(lang_column).isNotNull()).select(
        F.col(lang_column).alias("lang"), words.as_bytes(text_column).alias("text"))
    sums = texts.mapInArrow(_count_cells, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    names = sorted(found["lang"].unique())
    counts = np.zeros((CELLS, len(names)))
    counts[found["cell"], found["lang"].map({name: i for i, name in enumerate(names)}).astype(int)] = found["n"]
    counts += 0.5 * (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + CELLS) * CELLS  # unseen trigrams
    return names, counts / counts.sum(axis=0)


def mixture(chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Proportions of the languages (columns) in a text with these trigrams (rows, with their counts)."""

    def fit(chosen: list[int]) -> tuple[float, np.ndarray]:
        own, share = chances[:, chosen], np.full(len(chosen), 1 / len(chosen))
        for _ in range(ROUNDS if len(chosen) > 1 else 0):
            share = share * (own / (own @ share)[:, None] * weights[:, None]).sum(axis=0)
            share /= share.sum()
        return float(np.log(own @ share) @ weights), share

    scores = np.log(chances).T @ weights
    chosen = [int(np.argmax(scores))]
    best, share = float(scores[chosen[0]]), np.ones(1)
    penalty = 3 + np.log(weights.sum() + 1)
    while len(chosen) < chances.shape[1]:
        # the language that gains most where the mixture so far does badly
        gain = weights @ np.maximum(np.log(chances) - np.log(chances[:, chosen] @ share)[:, None], 0)
        gain[chosen] = -1
        more = [*chosen, int(np.argmax(gain))]
        score, found = fit(more)
        if score - best <= penalty:
            break
        chosen, best, share = more, score, found
    out = np.zeros(chances.shape[1])
    out[chosen] = share
    return out


def _predict(names: list[str], profiles: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, shares = [], [], []
            lettered = pc.match_substring_regex(batch.column("text").cast(pa.string()), r"\p{L}").to_pylist()
            for first, last, data, bounds in words.text_blocks(batch.column("text")):
                for row, a, b in zip(range(first, last), bounds[:-1], bounds[1:]):
                    counts = np.bincount(trigram_cells(data[a:b]), minlength=CELLS) if lettered[row] and names else ()
                    at = np.flatnonzero(counts)
                    if not len(at):
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        shares.append([])
                        continue
                    found = mixture(profiles[at], counts[at].astype(float))
                    top = int(np.argmax(found))
                    langs.append(names[top])
                    scores.append(float(min(found[top], 1.0)))
                    shares.append([(names[i], float(found[i])) for i in np.flatnonzero(found)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                names=[*batch.schema.names[:-1], "lang_pred", "score", "shares"])

    return run


def identify_languages(docs: DataFrame, names: list[str], profiles: np.ndarray, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The id, lang_pred (main language), score (its share of the text) and shares (all languages found) of each text.

    A null text and one without letters are `und`, with score 0 and no shares; so is every text if no language was
    learned. Repeated rows get equal results.
    """
    texts = docs.select(F.col(id_column), words.as_bytes(text_column).alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        _predict(names, profiles), f"`{id_column}` {id_type}, lang_pred string, score double, shares map<string, double>")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of all documents, learned from the labelled four fifths of them."""
    docs = words.read_documents(spark, source_dir).select("doc_id", "text", "lang")
    names, profiles = learn_profiles(docs.where(~held_out()))
    return identify_languages(docs, names, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")
