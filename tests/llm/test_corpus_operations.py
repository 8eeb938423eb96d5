"""Corpus operations against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import base64
import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import (byte_bpe, decontamination, fingerprints, jaccard_join, language_id, personal_data, pieces,
                          sharding, substring_dedup)
from starload.llm.frozen import BATCH_BYTES, BATCH_LIMIT, frozen

DOCS = "doc_id long, text string, key string, gram string, size string"  # with names that the operations use themselves
WORDS = [a + b for a in "ba ke li mo nu".split() for b in "ra se ti vo xu".split()]


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "k", None, "s") for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    base = [sentence(rnd, rnd.randint(1, 90)) for _ in range(25)]
    out = [*base, None, "", " \n", base[0], base[0], base[1].upper(), "one two", "one two", sentence(rnd, 3000)]
    for text in base[:12] * 4:  # near copies of near copies
        words = text.split()
        for _ in range(len(words) // 40 + 1):
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
        out.append(" ".join(words))
    return out + [base[2] + "\t" + base[3]]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_windows_go_and_nothing_else(spark, texts):
    for width in (5, 12):
        lists = [words_of(t) for t in texts]
        seen = collections.Counter(tuple(w[i:i + width]) for w in lists for i in range(len(w) - width + 1))
        expected = {}
        for number, w in enumerate(lists):
            gone = {k for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for k in range(i, i + width)}
            expected[number] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
        got = substring_dedup.remove_repeats(table(spark, texts), width).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got} == expected


def test_groups_of_near_copies_match_brute_force(spark, texts):
    sets = []
    for text in texts:
        w = words_of((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: group.index(g) for g in group}
    got = jaccard_join.similar_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), low[group[i]]) for i, s in enumerate(sets)}


def test_one_of_each_group_stays_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    """Scans before and after the grouping put the rows into different partitions, as when executors come or go."""
    rnd = random.Random(5)
    texts = [sentence(rnd, 40) for _ in range(12)]
    path, setting = str(tmp_path / "docs"), "spark.sql.files.minPartitionNum"
    table(spark, texts * 2).repartition(6).write.parquet(path)
    group = jaccard_join.similar_groups

    def group_then_split(*args, **kwargs):
        found = group(*args, **kwargs)
        spark.conf.set(setting, 6)
        return found

    monkeypatch.setattr(jaccard_join, "similar_groups", group_then_split)
    spark.conf.set(setting, 1)
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(path), "").collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(r.text for r in kept) == sorted(texts)


def test_empty_tables_stay_empty(spark):
    none = table(spark, [])
    assert substring_dedup.remove_repeats(none).count() == jaccard_join.similar_groups(none).count() == 0
    assert sharding.shuffle_into_shards(none).count() == fingerprints.compare_with_next(none).count() == 0
    assert language_id.identify_languages(none, *language_id.learn_profiles(none.withColumn("lang", F.lit("en")))).count() == 0
    assert decontamination.find_leaks(none, none, item_column="doc_id").count() == byte_bpe.encode_texts(none).count() == 0
    assert personal_data.learn_patterns(none) == frozenset()


def test_shards_have_exact_sizes_and_lose_no_row(spark, texts):
    got = sharding.shuffle_into_shards(table(spark, texts, [None, None, *range(len(texts) - 2)]), 7).collect()
    assert collections.Counter(r.text for r in got) == collections.Counter(texts)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    matrix = np.array([sharding.communication_matrix([30, 50], [20, 60], seed) for seed in range(3000)])
    assert (matrix.sum(axis=2) == [30, 50]).all() and (matrix.sum(axis=1) == [20, 60]).all()
    assert abs(matrix[:, 0, 0].mean() - 7.5) < 0.15 and abs(matrix[:, 0, 0].var() - 3.56) < 0.4  # 30*20*60*50/(80*80*79)


def test_bpe_equals_the_public_encoder_and_decodes_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("own", pat_str=pieces.PIECES, mergeable_ranks=ranks, special_tokens={})
    more = [*texts, "naïve 你好 🙂🙂", "a" * 700, " " * 90 + "x", "it's 1234567 <|endoftext|>"]
    for row in byte_bpe.decode_texts(byte_bpe.encode_texts(table(spark, more), path)).collect():
        assert row.token_ids == public.encode_ordinary(more[row.doc_id] or "") and row.decoded == (more[row.doc_id] or "")


def test_strict_personal_data_and_masking(spark):
    texts = ["write to a.b@c-d.org, or +1 (202) 555-0143.", "10.0.0.255 and 10.0.0.256", "4111 1111 1111 1111 4111111111111112", None, ""]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in personal_data.find_personal_data(table(spark, texts), frozenset()).collect()}
    assert found == {0: [("email", "a.b@c-d.org"), ("phone", "+1 (202) 555-0143")], 1: [("ip", "10.0.0.255")], 2: [], 3: [], 4: []}
    masked = personal_data.mask_personal_data(table(spark, texts), frozenset()).orderBy("doc_id").collect()
    assert [r.text for r in masked][:2] == ["write to <email>, or <phone>.", "<ip> and 10.0.0.256"] and masked[3].text is None


def test_private_tokens_are_learned_from_votes():
    rnd = random.Random(4)
    lines = [f"{sentence(rnd, 4)} password=x{rnd.getrandbits(60):015x}A1 in {rnd.randint(1, 9999)} of {rnd.random():.2f}" for _ in range(200)]
    codes = collections.Counter(code for line in lines for *_, code in personal_data.loose_spans(line, []))
    patterns = personal_data.private_patterns(np.array(list(codes)), np.array(list(codes.values()), dtype=float))
    taken = [line[a:b] for line in lines for a, kind, b in personal_data.all_spans(line, patterns) if kind == 4]
    assert len(taken) == 200 and all(t.startswith("password=") for t in taken)


def test_benchmark_text_is_found_with_changed_words_only_where_it_is(spark):
    rnd = random.Random(8)
    letters = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    item = letters(30)
    changed = item.split()
    changed[7] = changed[19] = "other"
    docs = table(spark, [letters(400), f"{letters(50)} {item.upper()}, {letters(9)}", f"{letters(5)} {' '.join(changed)}", None, "", item])
    bench = spark.createDataFrame([(5, item), (6, None), (7, letters(20))], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_shared) for r in decontamination.find_leaks(docs, bench).collect()} == {
        (1, 5, 30), (2, 5, 28), (5, 5, 30)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()) == [0, 3, 4]


def test_short_and_unspaced_passages_are_found(spark):
    items = ["What is the capital of Peru?", "17 + 25 = 42", "水的沸点是多少度？", "光の速さは毎秒何キロメートルですか", "北京", "?!", "𠮷野家 7"]
    docs = ["Quiz: what is the capital of peru? Lima. What is the capital of Peru?", "so 17 + 25 = 42 holds", "老师问：水的沸点是多少度？小明答",
            "先生は光の速さは毎秒何キロメートルですかと聞いた", "我在北京住", "at 𠮷野家 7x, 𠮷野家7", "the capital of Peru", "17 + 26 = 42", "水的沸点", "?!"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id, r.n_shared) for r in found} == {(0, 0, 6), (1, 1, 3), (2, 2, 9), (3, 3, 17), (4, 4, 2), (5, 6, 4)}
    assert len(found) == 6
    assert sorted(r.doc_id for r in decontamination.drop_leaks(table(spark, docs), bench).collect()) == [6, 7, 8, 9]


def test_a_common_word_in_the_benchmark_removes_only_texts_made_of_it(spark):
    docs = table(spark, ["Yes.", "yes and no", f"so yes {sentence(random.Random(1), 50)}", "no"])
    bench = spark.createDataFrame([(1, "yes")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, bench).collect()) == [0, 1, 2]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()) == [2, 3]


def test_a_large_benchmark_stays_out_of_the_driver(spark, monkeypatch):
    rnd, fetched, frame = random.Random(9), [], type(spark.range(0))
    items = [" ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(300)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, [f"so {item} it is" for item in items[::3]] + [sentence(rnd, 50)])
    for name in ("collect", "toLocalIterator"):

        def fetch(self, *args, get=getattr(frame, name), **kwargs):
            fetched.append(rows := list(get(self, *args, **kwargs)))
            return rows

        monkeypatch.setattr(frame, name, fetch)
    monkeypatch.setattr(decontamination, "FILTER_WORDS", 64, raising=False)
    found = decontamination.find_leaks(docs, bench)
    assert sum(map(len, fetched)) <= 64
    assert {(r.doc_id, r.item_id, r.n_shared, r.start_word, r.end_word) for r in found.collect()} == {
        (i, 3 * i, 12, 1, 13) for i in range(100)}


def test_fingerprint_likeness_is_near_the_true_share(spark, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_next(table(spark, texts)).collect()}
    shingles = lambda t: {tuple(words_of(t)[i:i + 5]) for i in range(len(words_of(t)) - 4)} or {tuple(words_of(t))}
    errors = []
    for number, text in enumerate(texts):
        text, after = text or "", texts[(number + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        a, b = shingles(text), shingles(edited)
        assert got[number].edited == edited
        errors.append(got[number].near_edited - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.25
    assert got[0].fingerprint == got[28].fingerprint


def test_result_reads_kept_fingerprints_and_only_works_out_those_of_edited_texts(spark, texts):
    result = fingerprints.compare_with_next(table(spark, texts))
    assert result._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_heads_of_next_texts_are_dealt_once_and_fingerprints_travel_as_bytes(spark, texts):
    result = fingerprints.compare_with_next(table(spark, texts))
    plan = result._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("head#" in line or "fingerprint#" in line for line in dealt)


def test_long_rows_reach_functions_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    before = spark.conf.get(BATCH_LIMIT, None)
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("ten bytes "), 1000).alias("text"))
    got = [r.size for r in frozen(rows.mapInArrow(sizes, "size long")).collect()]
    assert sum(got) > 30_000_000 and max(got) < 2 * BATCH_BYTES and spark.conf.get(BATCH_LIMIT, None) == before


def test_language_of_unseen_texts_and_mixtures(spark):
    rnd = random.Random(3)
    speak = lambda lang, n: " ".join("".join(rnd.choices(lang, k=rnd.randint(2, 7))) for _ in range(n))
    tongues = {"x": "abcde", "y": "efghi", "z": "mnopé"}
    rows = [(i, speak(t, 40), k) for i, (k, t) in enumerate(list(tongues.items()) * 40)]
    names, profiles = language_id.learn_profiles(spark.createDataFrame([*rows, (999, "abc", None)], "doc_id long, text string, lang string"))
    new = [speak(tongues["x"], 30), speak(tongues["z"], 5), speak(tongues["x"], 300) + " " + speak(tongues["z"], 100), None, "12 + 3", "5 a", "a 5", "é"]
    got = language_id.identify_languages(table(spark, new), names, profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["x", "z", "x", "und", "und", "x", "x", "z"]
    assert got[2].shares.keys() == {"x", "z"} and 0.65 < got[2].score < 0.85
