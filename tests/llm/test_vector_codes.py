"""Vector codes against plain k-means over all pairs of vectors and entries. All vectors are made up for the tests."""

import collections
import hashlib

import numpy as np

from starload.llm import vector_codes

SCHEMA = "vec_id long, label int, code string, embedding array<float>"  # with a name that the operation uses itself


def plain_codes(ids, vectors):
    whole = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 1024).astype(np.int64)
    whole = whole[np.argsort(ids, kind="stable")]
    books = [part[:256].copy() for part in np.split(whole, 4, axis=1)]
    for last in range(5):
        codes, error = [], np.zeros(len(whole), dtype=np.int64)
        for number, part in enumerate(np.split(whole, 4, axis=1)):
            squares = ((part[:, None] - books[number]) ** 2).sum(axis=2)
            best = squares.argmin(axis=1)
            codes.append(best)
            error += squares.min(axis=1)
            if last < 4:
                for entry in np.unique(best):
                    books[number][entry] = part[best == entry].sum(axis=0) // (best == entry).sum()
    return {i: ("".join(f"{c[at]:02x}" for c in codes), error[at]) for at, i in enumerate(sorted(ids))}, books


def test_codes_equal_plain_k_means(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (40, 16))
    vectors = (centres[rng.integers(0, 40, 6000)] + rng.normal(0, 0.05, (6000, 16))).astype(np.float32)
    vectors[1000:2500] = vectors[7]  # a large group of copies
    vectors[2600:2700] = np.round(vectors[2600:2700] * 4) / 4  # many ties
    ids = rng.permutation(6000).tolist()
    rows = [(i, None if i % 3 == 0 else i % 4, "x", v.tolist()) for i, v in zip(ids, vectors)]
    odd = [(9001, 1, "x", None), (9002, 1, "x", []), (9003, 1, "x", [0.5] * 15 + [None]), (9004, 1, "x", [float("nan")] * 16),
           (9005, None, "x", [0.1] * 15 + [float("inf")])]
    expected, books = plain_codes(ids, vectors)
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"),
                            ("codebooks_sha256", "string")]
    got = {r.vec_id: r for r in found.collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == expected
    by_label = collections.Counter()
    for i, label, *_ in rows:
        by_label[label] += expected[i][1]
    assert all(got[i].label_error == by_label[label] for i, label, *_ in rows)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got.values()} == {digest}


def test_few_and_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    some = vector_codes.compress_vectors(table([(i, i, None, [float(i)] * 4) for i in (1, 1, 2)])).rows.collect()
    assert sorted((r.vec_id, r.label, r.code, r.error) for r in some) == [(1, 1, "00000000", 0), (1, 1, "00000000", 0), (2, 2, "02020202", 0)]
    assert vector_codes.compress_vectors(table([])).rows.count() == 0
