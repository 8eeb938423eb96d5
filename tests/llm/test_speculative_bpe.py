"""Token ids of the guess-and-check encoder against the tokenizers library. All texts are made up for the tests."""

import hashlib
import os
import random

import regex
from tokenizers import Tokenizer

from starload.llm import pieces, speculative_bpe

DOCS = "doc_id long, text string, token_ids string"  # with a name that the operation uses itself
LETTERS = "abeinorstvl  '\n\t.,!?0123é你🙂ÀÿAB "


def texts():
    rnd = random.Random(4)
    made = ["".join(rnd.choices(LETTERS, k=rnd.randint(0, 80))) for _ in range(1500)]
    return [*made, made[0], None, "", " ", "it's 'they'll'", "a" * 3000, " " * 400 + "x", "x" + "\n" * 70,
            "<|endoftext|>", "so<|endoftext|>  it <|endoftext|><|endoftext|>\n", "<|endoftext", " ".join(made)]


def test_pieces_are_those_of_the_pattern():
    rnd = random.Random(2)
    many = ["".join(rnd.choices("stmdrevl'' \n\t.1é你", k=rnd.randint(0, 12))) for _ in range(40_000)]
    assert pieces.cut_texts(many) == list(map(regex.compile(pieces.PIECES).findall, many))


def test_ids_and_decoded_texts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], speculative_bpe.VOCABULARY_FILE)
    public, given = Tokenizer.from_file(path), texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(given)], DOCS)
    encoded = speculative_bpe.encode_texts(docs, path, decoded_column="again")
    rows = speculative_bpe.decode_texts(encoded, path).collect()
    assert len(rows) == len(given)
    for row in rows:
        expected = public.encode(given[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == row.again == public.decode(expected, skip_special_tokens=False) == (given[row.doc_id] or "")
    assert speculative_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_the_job_returns_digests_of_ids_and_text(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], speculative_bpe.VOCABULARY_FILE)
    public, given = Tokenizer.from_file(path), [None, "", "hello  world", "x<|endoftext|>"]
    spark.createDataFrame([(i, t) for i, t in enumerate(given)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = speculative_bpe.document_tokens(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    ids = [public.encode(t or "", add_special_tokens=False).ids for t in given]
    assert sorted(map(tuple, found.collect())) == [
        (i, len(ids[i]), digest(",".join(map(str, ids[i]))), digest(t or "")) for i, t in enumerate(given)]
