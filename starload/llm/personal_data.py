"""Finds personal data and credentials in texts, and masks them.

Addresses, card and phone numbers have strict formats and are always taken. Credentials and other identifiers have not:
any token with a digit may be one. Several weak labelers, each often wrong or silent, vote on such tokens: known formats,
a gazetteer of field names, words before the token, and its make-up. Expectation-maximisation estimates from all votes of
the corpus how far each labeler can be trusted, without any labelled text. The resulting beliefs train a logistic
classifier on votes and make-up together, and that decides.

Votes and make-up fall into a fixed number of patterns, so the corpus is summed up as a small table of counts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm import words

OUTER_MARKS = ".,;:!?()[]{}\"'`"
KINDS = ("email", "ip", "card", "phone", "secret")
FIELD_NAMES = frozenset("password passwd pwd pass secret token apikey api_key key auth login user username ssn iban passport account".split())
CUES = frozenset("password passwort contraseña mdp key token secret login account konto compte cuenta passport ssn iban id".split())
VOTERS = 5

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
FORMATS = re.compile(r"A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9-]{16,}|xox[a-z]-[A-Za-z0-9-]{10,}|eyJ[\w-]{10,}\.[\w.-]+")
PLAIN_NUMBER = re.compile(r"[^\w]*[0-9][0-9.,:%/-]*[^\w]*")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As scanning for local part, @ and dotted domain would find them, but starting from the @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all e-mail and IP addresses, card numbers and phone numbers, in that order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _votes(token: str, before: str) -> tuple[int, ...]:
    """What each labeler says of a token: 0 nothing, 1 private, 2 harmless."""
    name = re.split(r"[=:]", token, maxsplit=1)[0].lower() if "=" in token or ":" in token else ""
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    return (
        1 if FORMATS.search(token) else 0,
        1 if name in FIELD_NAMES else 0,
        1 if before.strip(".,:;=").lower() in CUES else 0,
        2 if PLAIN_NUMBER.fullmatch(token) else 0,
        1 if digits >= 4 and letters >= 4 and len(token) >= 14 else 2 if len(token) < 10 else 0,
    )


def _make_up(token: str) -> tuple[int, ...]:
    """Length, share of digits, capitals, and an inner = or :, each in a few steps."""
    return (min(len(token) // 8, 4), min(3 * sum(map(str.isdigit, token)) // len(token), 2),
            int(any(map(str.isupper, token))), int("=" in token[1:-1] or ":" in token[1:-1]))


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Start, end and pattern number of each token with a digit that no strict span touches."""
    number = 0
    for match in TOKEN.finditer(text):
        start, end = match.span()
        while number < len(strict) and strict[number][2] <= start:
            number += 1
        if number < len(strict) and strict[number][0] < end:
            continue
        token = match[0].strip(OUTER_MARKS)
        start = text.index(token, start)
        before = [word for word in text[max(0, start - 24):start].split() if any(map(str.isalpha, word))]
        code = 0
        for value, base in zip((*_votes(token, before[-1] if before else ""), *_make_up(token)), (3,) * VOTERS + (5, 3, 2, 2)):
            code = code * base + value
        yield start, start + len(token), code


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The votes, and all features as 0/1 columns, of pattern numbers."""
    columns = []
    for base in (2, 2, 3, 5, *(3,) * VOTERS):
        columns.append(codes % base)
        codes = codes // base
    votes = np.stack(columns[4:][::-1], axis=1)
    hot = [column == value for column, top in zip(columns, (2, 2, 3, 5, *(3,) * VOTERS)) for value in range(1, top)]
    return votes, np.stack([np.ones(len(votes)), *hot], axis=1).astype(float)


def private_patterns(codes: np.ndarray, counts: np.ndarray) -> frozenset[int]:
    """Which patterns are private data: reliabilities by expectation-maximisation, then the classifier they train."""
    if not len(codes):
        return frozenset()
    votes, features = _decoded(codes)
    belief = np.clip(0.5 + 0.4 * np.sign((votes == 1).sum(axis=1) - 1.5 * (votes == 2).sum(axis=1) - 0.5), 0.02, 0.98)
    for _ in range(50):
        odds = np.log((belief @ counts + 1) / ((1 - belief) @ counts + 1)) * np.ones(len(codes))
        for voter in range(VOTERS):
            for says in range(3):
                chosen = votes[:, voter] == says
                private = (belief[chosen] @ counts[chosen] + 0.5) / (belief @ counts + 1.5)
                harmless = ((1 - belief[chosen]) @ counts[chosen] + 0.5) / ((1 - belief) @ counts + 1.5)
                odds[chosen] += np.log(private / harmless)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(30):  # Newton steps on the logistic loss, lightly held to 0
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (guess - belief)) + 1e-4 * weights
        curve = (features * (share * guess * (1 - guess))[:, None]).T @ features + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    backed = (votes == 1).any(axis=1)  # no token is private unless some labeler says so
    return frozenset(codes[(features @ weights > 0) & backed].tolist())


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, int] = {}
    for batch in batches:
        for text in batch.column(0):
            if text := text.as_py():
                for _, _, code in loose_spans(text, strict_spans(text)):
                    counts[code] = counts.get(code, 0) + 1
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["code", "n"])


def learn_patterns(docs: DataFrame, text_column: str = "text") -> frozenset[int]:
    """The patterns of private tokens, from all texts."""
    found = docs.select(text_column).mapInArrow(_count_patterns, "code long, n long").groupBy("code").agg(
        F.sum("n").alias("n")).orderBy("code").toPandas()  # a row per pattern, of which there is a fixed number
    return private_patterns(found["code"].to_numpy(), found["n"].to_numpy(dtype=float))


def all_spans(text: str, patterns: frozenset[int]) -> list[tuple[int, int, int]]:
    """Strict spans and those of private tokens, as (start, kind, end) in order."""
    strict = strict_spans(text)
    return sorted(strict + [(a, 4, b) for a, b, code in loose_spans(text, strict) if code in patterns])


def find_personal_data(docs: DataFrame, patterns: frozenset[int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and spans (array of kind, start, end in code points, end exclusive) of each text, in order of start.

    Null and empty texts have an empty array. Spans of different kinds may overlap. Repeated rows give equal results.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in all_spans(text.as_py() or "", patterns)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=[id_column, "spans"])

    given = docs.select(id_column, text_column)
    id_type = given.schema[0].dataType.simpleString()
    return given.mapInArrow(run, f"`{id_column}` {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def mask_personal_data(docs: DataFrame, patterns: frozenset[int], text_column: str = "text") -> DataFrame:
    """Replaces each span of personal data by its kind, like <email>; overlapping spans become one.

    All rows and columns are kept in place; a null text stays null.
    """
    at = docs.columns.index(text_column)

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for start, kind, end in all_spans(text or "", patterns):
            if start >= done:
                parts += text[done:start], f"<{KINDS[kind]}>"
            done = max(done, end)
        return "".join((*parts, text[done:])) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(text.as_py()) for text in batch.column(at)], batch.column(at).type)
            yield batch.set_column(at, batch.schema.names[at], texts)

    return docs.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema.fields]))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the strict kinds, a digest of their places, and all spans."""
    docs = words.read_documents(spark, source_dir).select("doc_id", "text")
    found = find_personal_data(docs, learn_patterns(docs))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != KINDS[4])).cast("binary"), 256).alias(
        "base_sha256"), listed(F.col("spans")).alias("spans"))
