"""Byte-level BPE encoding and decoding of whole texts by a published rank file.

The merges are run as a finite-state transducer. A state holds what is still undecided of a piece: the ways its last
bytes may become part of a longer token, each with the token that would come before. Reading a byte extends them and
gives the token that ends there if the text does. Once no longer token is open, at most one longest token after its
start, all tokens up to there are final and emitted. States and their transitions are worked out when first met and
kept, so common text runs through a table.

Decoding joins the tokens' bytes and turns them into text with an incremental UTF-8 decoder, since a token may end
inside a character.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm import words
from starload.llm.pieces import cut_texts

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_STEPS = 250_000  # of the transducer; some 50 MB with their states
KEPT_BYTES = 1_000_000  # of the pieces whose ids are remembered
NO_RANK = 1 << 40
TOKEN_BITS = 24
TOKEN_MASK = NO_TOKEN = (1 << TOKEN_BITS) - 1
SHORT = 64  # bytes of the pieces that are read side by side
DECODED_TOKENS = 4096  # tokens decoded at a time
ROWS_AT_A_TIME = 256


class Transducer:
    """Encodes pieces of text by ranked merges, as merging the lowest-ranked neighbours first would."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.length_of = {rank: len(token) for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.length_of) + 1, dtype=np.int64)
        self.lengths[list(self.length_of)] = list(self.length_of.values())
        # The beginnings of all tokens by number, 0 for none: the one with a byte more, which can grow, which are tokens.
        self.grown: dict[int, int] = {}
        numbers, self.can_grow, self.token_of = {b"": 0}, bytearray(1), [-1]
        for token, rank in ranks.items():
            for n in range(1, len(token) + 1):
                if token[:n] not in numbers:
                    numbers[token[:n]] = self.grown[numbers[token[:n - 1]] << 8 | token[n - 1]] = len(numbers)
                    self.can_grow.append(0)
                    self.token_of.append(-1)
                if n < len(token):
                    self.can_grow[numbers[token[:n]]] = 1
            self.token_of[numbers[token]] = rank
        self.split: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.clear()

    def clear(self) -> None:
        # A way is the beginning of an open token, below the token before it (NO_TOKEN at the start).
        self.numbers: dict[tuple[int, ...], int] = {}
        self.states: list[tuple[int, ...]] = []
        self.steps: dict[int, int] = {}  # by state and byte: next state, token and whether all is settled, as one number
        self._number((NO_TOKEN << TOKEN_BITS,))

    def _number(self, ways: tuple[int, ...]) -> int:
        number = self.numbers.setdefault(ways, len(self.states))
        if number == len(self.states):
            self.states.append(ways)
        return number

    def parts(self, piece: bytes, least: int = 1) -> list[bytes]:
        """Merges the bytes of a piece step by step, down to `least` parts at most."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes a token; none for one byte, or if merging never makes it."""
        if token not in self.split:
            parts = self.parts(token, least=2)
            self.split[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.split[token]

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged together.

        Undoes their merges from the latest back. A merge across the border would have won if it ranks before the merge
        that took one of its sides away; of equal ranks the left one goes first.
        """
        right, ranks = self.bytes_of[token], self.ranks
        if len(right) > 1 and self._halves(right) is None:
            return False
        if last == NO_TOKEN:
            return True
        left, before = self.bytes_of[last], NO_RANK
        while ranks.get(left + right, NO_RANK) >= before:
            a, b = ranks[left] if len(left) > 1 else -1, ranks[right] if len(right) > 1 else -1
            if a == b == -1:
                return True
            if a > b:
                left, before = self._halves(left)[1], a
            else:
                right, before = self._halves(right)[0], b + 1
        return False

    def _step(self, state: int, byte: int) -> int:
        done, open_ways = NO_TOKEN, []
        for way in self.states[state]:
            last, begun = way >> TOKEN_BITS, self.grown.get((way & TOKEN_MASK) << 8 | byte)
            if begun is not None:
                if done == NO_TOKEN and (token := self.token_of[begun]) >= 0 and self._may_follow(last, token):
                    done = token
                if self.can_grow[begun]:
                    open_ways.append(last << TOKEN_BITS | begun)
        found = (self._number((*open_ways, done << TOKEN_BITS)) << TOKEN_BITS | done) << 1 | (not open_ways)
        self.steps[state << 8 | byte] = found
        return found

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.steps) > KEPT_STEPS:
            self.clear()
        out, waiting, state, known = [], [], 0, self.steps.get
        for byte in piece:
            if (step := known(state << 8 | byte)) is None:
                step = self._step(state, byte)
            waiting.append(step >> 1 & TOKEN_MASK)
            state = step >> 1 + TOKEN_BITS
            if step & 1:
                out += self._settle(waiting)
                waiting = []
        return (*out, *self._settle(waiting))

    def encode_many(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many short pieces, read side by side: all ids, and how many of them each piece has."""
        if len(self.steps) > KEPT_STEPS:
            self.clear()
        ends = np.cumsum(lengths)
        at, until, state, ending = ends - lengths, ends, np.zeros(len(ends), dtype=np.int64), np.zeros(len(data), dtype=np.int64)
        while len(at):
            keys = state << 8 | data[at]
            found = list(map(self.steps.get, keys.tolist()))
            if None in found:
                found = [self.steps.get(key) or self._step(key >> 8, key & 255) if step is None else step
                         for key, step in zip(keys.tolist(), found)]
            steps = np.array(found, dtype=np.int64)
            ending[at], state, at = steps >> 1 & TOKEN_MASK, steps >> 1 + TOKEN_BITS, at + 1
            going = at < until
            at, until, state = at[going], until[going], state[going]
        taken, at, first = np.zeros(len(data), dtype=bool), ends - 1, ends - lengths
        while len(at):
            taken[at] = True
            at = at - self.lengths[ending[at]]
            at, first = at[at >= first], first[at >= first]
        return ending[taken], np.add.reduceat(taken, ends - lengths, dtype=np.int64)

    def _settle(self, waiting: list[int]) -> list[int]:
        """The tokens that cover bytes, given the token that ends at each byte."""
        found, at = [], len(waiting)
        while at:
            found.append(token := waiting[at - 1])
            at -= self.length_of[token]
        return found[::-1]


class Encoder:
    """Encodes whole texts, piece by piece, remembering pieces met before."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers in a byte string."""
        cut, known = cut_texts(texts), self.known
        if self.kept > KEPT_BYTES:
            known.clear()
            self.kept = 0
        short, ranks = [], self.transducer.ranks
        for piece in set().union(*cut).difference(known):
            coded = piece.encode()
            self.kept += len(coded)
            if coded in ranks or len(coded) > SHORT:
                known[piece] = array("i", self.transducer.encode(coded)).tobytes()
            else:
                short.append((piece, coded))
        if short:
            ids, counts = self.transducer.encode_many(np.frombuffer(b"".join(coded for _, coded in short), np.uint8),
                                                      np.array([len(coded) for _, coded in short]))
            packed, ends = ids.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
            known.update(zip((piece for piece, _ in short), (packed[a:b] for a, b in zip([0, *ends], ends))))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        reader, found = codecs.getincrementaldecoder("utf-8")("replace"), list(map(self.transducer.bytes_of.__getitem__, ids))
        parts = [reader.decode(b"".join(found[i:i + DECODED_TOKENS])) for i in range(0, len(found), DECODED_TOKENS)]
        return "".join(parts) + reader.decode(b"", final=True)


@lru_cache(maxsize=1)
def encoder_of(rank_file: bytes) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(rank_file)


def _rank_file(spark: SparkSession, path: str | None):
    """The rank file's contents (under a megabyte), for all executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_path: str | None = None, text_column: str = "text",
                 out_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """Replaces the text column by the text's token ids (array of int), without special tokens.

    A null or empty text has no tokens. All other columns are kept; one already named like the output is replaced.
    `rank_path` is a rank file on the machine that starts the job; by default the one in the folder TOKENIZER_DIR.
    `decoded_column` also takes the text that the ids stand for, which saves sending them out again to check them.
    """
    ranks = _rank_file(docs.sparkSession, rank_path)
    rest = [c for c in docs.columns if c not in (text_column, out_column, decoded_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                found = encoder.encode([text or "" for text in part.column(len(rest)).to_pylist()])
                offsets = np.concatenate(([0], np.cumsum(list(map(len, found))))) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                columns = [*part.columns[:-1], ids]
                if decoded_column:
                    columns.append(pa.array([encoder.decode(np.frombuffer(x, np.int32).tolist()) for x in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    given = docs.select(*rest, text_column)
    schema = T.StructType([*given.schema.fields[:-1], T.StructField(out_column, T.ArrayType(T.IntegerType()))])
    if decoded_column:
        schema.add(decoded_column, T.StringType())
    return given.mapInArrow(run, schema)


def decode_texts(rows: DataFrame, rank_path: str | None = None, ids_column: str = "token_ids",
                 out_column: str = "decoded") -> DataFrame:
    """Adds the text that the token ids stand for; null ids give an empty text. An id outside the file is an error."""
    ranks = _rank_file(rows.sparkSession, rank_path)
    given = rows.drop(out_column)
    at = given.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                texts = [encoder.decode(ids.values.to_pylist() if ids.is_valid else ()) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, out_column])

    return given.mapInArrow(run, T.StructType([*given.schema.fields, T.StructField(out_column, T.StringType())]))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    docs = words.read_documents(spark, source_dir).select("doc_id", "text")
    return encode_texts(docs, decoded_column="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
