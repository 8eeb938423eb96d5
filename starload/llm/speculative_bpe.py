"""Byte-level BPE by guessing and checking, for vocabulary files of the tokenizers library.

Each distinct piece of a block of texts is first cut greedily into the longest tokens of the vocabulary. Such a guess is
what merging would give exactly if no two neighbours in it would have merged differently, so all neighbouring pairs of
the block are checked at once on arrays. Only the pieces with a failing pair are merged step by step.

A piece's ids are kept as bytes, since frequent pieces come back: looking up a text is then one join of byte strings.
What is kept is bounded, and so is the text that is cut at a time.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm import words
from starload.llm.pieces import cut_texts

VOCABULARY_FILE = "byte_bpe_50k.json"
KEPT_BYTES = 2_000_000  # of the pieces whose ids are remembered
SHORT = 64  # bytes of the pieces that are merged many at a time
ROWS_AT_A_TIME = 256
NEVER = 1 << 40  # the rank of a merge that doesn't exist


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and the tables to check them; ready to be sent to tasks."""

    def __init__(self, text: str):
        """`text` is the file's content. Added tokens are found in texts as they stand, before anything else."""
        file = json.loads(text)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        ids, merges = file["model"]["vocab"], file["model"]["merges"]
        self.added = {token["content"]: token["id"] for token in file["added_tokens"]}
        size = max(*ids.values(), *self.added.values(), 0) + 1
        self.token_bytes = [b""] * size
        for token, number in ids.items():
            self.token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.added.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = [ids[letter] for letter in letters]
        self.rank = np.full(size, -1)  # when a token is merged; -1 for single bytes
        self.halves = np.zeros((2, size), dtype=np.int64)
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        left, right = (np.array([ids[pair[side]] for pair in pairs], dtype=np.int64) for side in (0, 1))
        made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.rank[made], self.halves[:, made] = np.arange(len(made)), (left, right)
        order = np.argsort(left * size + right)
        self.pair_keys, self.pair_ranks = (left * size + right)[order], order
        self.merged = made
        self._index_openings(ids.values())
        self.sound = np.ones(size, dtype=bool)
        self.sound[made] = self.stay_apart(left, right, np.arange(len(made)))
        for _ in range(max(map(len, self.token_bytes))):
            before = self.sound.copy()
            self.sound[made] &= before[left] & before[right]
            if (before == self.sound).all():
                break

    def _index_openings(self, ids) -> None:
        """Numbers the beginnings of all tokens, with the step from each to the next by one byte more."""
        nodes, steps, ends = {b"": 0}, [], {}
        for number in ids:
            token = self.token_bytes[number]
            for n in range(1, len(token) + 1):
                if token[:n] not in nodes:
                    nodes[token[:n]] = len(nodes)
                    steps.append((nodes[token[:n - 1]] << 8 | token[n - 1], nodes[token[:n]]))
            ends[nodes[token]] = number
        self.step_keys, self.step_nodes = np.array(sorted(steps), dtype=np.int64).T.copy()
        self.node_tokens = np.full(len(nodes), -1)
        self.node_tokens[list(ends)] = list(ends.values())

    def longest(self, data: np.ndarray, room: np.ndarray) -> np.ndarray:
        """The longest token that begins at each byte and fits into the `room` left there."""
        found, at, nodes, depth = np.zeros(len(data), dtype=np.int64), np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            keys = nodes << 8 | data[at + depth]
            step = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
            known = self.step_keys[step] == keys
            at, nodes, depth = at[known], self.step_nodes[step[known]], depth + 1
            ends = self.node_tokens[nodes] >= 0
            found[at[ends]] = self.node_tokens[nodes[ends]]
            more = room[at] > depth
            at, nodes = at[more], nodes[more]
        return found

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or NEVER."""
        keys = left * len(self.rank) + right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_ranks[place], NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging the bytes of two neighbours leaves the border between them, for many pairs at once.

        Undoes the merges of both sides from the latest back. One across the border would have won if it ranks before the
        merge that took its side away; of equal ranks the left one goes first. `before` bounds the ranks that count.
        """
        out, at = np.ones(len(left), dtype=bool), np.arange(len(left))
        limit = np.broadcast_to(before, len(left))
        while len(at):
            crossed = self.ranks_of(left, right) < limit
            out[at[crossed]] = False
            a, b = self.rank[left], self.rank[right]
            go = ~crossed & ((a >= 0) | (b >= 0))
            at, left, right, a, b = at[go], left[go], right[go], a[go], b[go]
            undo_left = a > b
            limit = np.where(undo_left, a, b + 1)
            left, right = np.where(undo_left, self.halves[1, left], left), np.where(undo_left, right, self.halves[0, right])
        return out


class Encoder:
    """Encodes and decodes texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.added, reverse=True))) + ")")
        size = len(vocabulary.rank)
        self.merges = dict(zip(vocabulary.pair_keys.tolist(), vocabulary.pair_ranks.tolist()))
        self.merged, self.size = vocabulary.merged.tolist(), size
        self.token_lengths = np.array(list(map(len, vocabulary.token_bytes)))
        self._forget()

    def _forget(self) -> None:
        self.known = {token: np.int32(number).tobytes() for token, number in self.vocabulary.added.items()}
        self.kept = 0

    def merge(self, piece: bytes) -> list[int]:
        """Merges the bytes of one piece, the lowest rank first and of equal ones the leftmost."""
        parts, end = [self.vocabulary.byte_ids[b] for b in piece], len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(rank, i, a, b) for i, (a, b) in enumerate(pairwise(parts))
                 if (rank := self.merges.get(a * self.size + b)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j == end or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < end and (rank := self.merges.get(parts[x] * self.size + parts[y])) is not None:
                    heapq.heappush(queue, (rank, x, parts[x], parts[y]))
        return [part for part in parts if part >= 0]

    def guess(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest tokens from left to right in pieces of the given lengths: all ids, how many of them each piece has,
        and whether merging gives the same."""
        ends = np.cumsum(lengths)
        piece_of = np.repeat(np.arange(len(lengths)), lengths)
        tokens = self.vocabulary.longest(data, ends[piece_of] - np.arange(len(data)))
        following = np.arange(len(data)) + self.token_lengths[tokens]
        begins, at = np.zeros(len(data), dtype=bool), ends - lengths
        while len(at):  # one token of every piece at a time
            begins[at] = True
            after = following[at]
            at = after[after < ends[piece_of[at]]]
        ids, piece = tokens[begins], piece_of[begins]
        right = np.ones(len(lengths), dtype=bool)
        right[piece[~self.vocabulary.sound[ids]]] = False
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        right[piece[inside[~self.vocabulary.stay_apart(ids[inside], ids[inside + 1])]]] = False
        return ids, np.bincount(piece, minlength=len(lengths)), right

    def merge_together(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges many short pieces, one merge of each at a time: all ids, and how many of them each piece has."""
        ids, piece = np.array(self.vocabulary.byte_ids)[data], np.repeat(np.arange(len(lengths)), lengths)
        places = np.arange(len(ids))
        ranks = np.full(len(ids), NEVER)  # of the merge with the next part
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        ranks[inside] = self.vocabulary.ranks_of(ids[inside], ids[inside + 1])
        done_ids, done_places, done_pieces = [], [], []
        while len(ids):
            firsts = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.minimum.reduceat(ranks << 20 | np.arange(len(ids)) - np.repeat(firsts, np.diff(firsts, append=len(ids))), firsts)
            over = np.repeat(best >> 20 == NEVER, np.diff(firsts, append=len(ids)))
            for kept, values in ((done_ids, ids), (done_places, places), (done_pieces, piece)):
                kept.append(values[over])
            at = (firsts + (best & 0xFFFFF))[best >> 20 < NEVER]
            ids[at] = self.vocabulary.merged[ranks[at]]
            stay = ~over
            stay[at + 1] = False
            ranks[at] = NEVER
            moved = np.cumsum(stay) - 1
            ids, places, piece, ranks, at = ids[stay], places[stay], piece[stay], ranks[stay], moved[at]
            for left in (at[at > 0] - 1, at[at < len(ids) - 1]):
                same = piece[left] == piece[left + 1]
                ranks[left[same]] = self.vocabulary.ranks_of(ids[left[same]], ids[left[same] + 1])
        order = np.argsort(np.concatenate(done_places))
        return np.concatenate(done_ids)[order], np.bincount(np.concatenate(done_pieces), minlength=len(lengths))

    def _learn(self, pieces: list[str]) -> None:
        """Finds the ids of new pieces and keeps them."""
        coded = [piece.encode() for piece in pieces]
        lengths = np.array(list(map(len, coded)))
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        ids, counts, right = self.guess(data, lengths)
        self._keep([piece for piece, fits in zip(pieces, right.tolist()) if fits], ids[np.repeat(right, counts)], counts[right])
        short = ~right & (lengths <= SHORT)
        if short.any():
            self._keep([pieces[i] for i in np.flatnonzero(short)],
                       *self.merge_together(data[np.repeat(short, lengths)], lengths[short]))
        for i in np.flatnonzero(~right & ~short):
            self.known[pieces[i]] = np.array(self.merge(coded[i]), dtype=np.int32).tobytes()
        self.kept += len(data)

    def _keep(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        packed, ends = ids.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
        self.known.update(zip(pieces, (packed[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers in a byte string."""
        if self.kept > KEPT_BYTES:
            self._forget()
        cut = cut_texts(texts)
        for number, text in enumerate(texts):
            if any(token in text for token in self.vocabulary.added):
                parts = self.added.split(text)  # every second one is an added token
                parts[::2] = cut_texts(parts[::2])
                cut[number] = [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else part)]
        new = list(set().union(*cut).difference(self.known))
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, added tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_encoders: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder for all tasks of a worker process."""
    if shared.value is not _encoders.get("of"):
        _encoders.update(of=shared.value, encoder=Encoder(shared.value))
    return _encoders["encoder"]


def _share(spark: SparkSession, path: str | None):
    """The vocabulary (a few megabytes), for all executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None, text_column: str = "text",
                 out_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """Replaces the text column by the text's token ids (array of int).

    No special tokens are put around a text, but those that stand in it are found. A null or empty text has no tokens.
    All rows and other columns are kept, whatever they hold; a column already named like the output is replaced.
    `vocabulary_path` is a file on the machine that starts the job; by default the one in the folder TOKENIZER_DIR.
    `decoded_column` also takes the text that the ids stand for, which saves sending them out again to check them.
    """
    shared = _share(docs.sparkSession, vocabulary_path)
    rest = [c for c in docs.columns if c not in (text_column, out_column, decoded_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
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


def decode_texts(rows: DataFrame, vocabulary_path: str | None = None, ids_column: str = "token_ids",
                 out_column: str = "decoded") -> DataFrame:
    """Adds the text that the token ids stand for; null ids give an empty text. An id outside the file is an error."""
    shared = _share(rows.sparkSession, vocabulary_path)
    given = rows.drop(out_column)
    at = given.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                texts = [encoder.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part.column(at)]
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
