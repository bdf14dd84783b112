"""Quality rules, near-duplicates, mixing, packing and the pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gleaner.llm.components import connected_components
from gleaner.llm.mixing import mix_sources, share_out, word_count
from gleaner.llm.near_duplicates import dart_signature, group_near_duplicates
from gleaner.llm.packing import pack
from gleaner.llm.quality import judge_quality, text_statistics
from gleaner.llm.tokens import default_vocabulary, encoder
from gleaner.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", " a\x0bb\x0c c\r\nd\n\n a b c\r\n", "x " * 5000,
             "\u00e9\u00a0\u2003 \U0001f600|#", "one\ntwo\none\n \n \none", "a b c d a b c e b c d", "<|endoftext|> a\x00b"]


def statistics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_text_statistics(table):
    draw = random.Random(1)
    texts = ODD_TEXTS + [" ".join(draw.choices("abcd\n", k=draw.randint(1, 40))) for _ in range(300)]
    found = text_statistics(table(list(enumerate(texts)), "i int, text string")).collect()
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == statistics(texts[row.i]), texts[row.i]


def test_held_out_documents_are_judged_well(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    labels = read_table(spark, sf01, "labels")
    trusted = labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id")
    judged = judge_quality(docs, trusted).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    good, poor = ([r.kept for r in judged if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.98 and np.mean(poor) <= 0.5


def test_quality_without_trusted_documents_or_rows(table):
    docs = table([(1, "word " * 3, 5), (None, None, 6), (2, " ".join(map(str, range(60))), 7)], "doc_id int, text string, score int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, table([], "doc_id int")).collect()}
    assert kept == {1: False, None: False, 2: True}
    assert judge_quality(docs.limit(0), table([], "doc_id int")).count() == 0


@pytest.mark.parametrize("low", [0.3, 2.0])
def test_darts_estimate_weighted_similarity(low):
    draw, agree, true = np.random.default_rng(4), [], []
    for n in (3, 40, 2000):
        for _ in range(12):
            elements, left = draw.integers(0, 1 << 63, n).astype(np.uint64), draw.uniform(low, 9, n)
            right = left * draw.uniform(0.4, 1.3, n)
            agree.append((dart_signature(elements, left, 128) == dart_signature(elements, right, 128)).mean())
            true.append(np.minimum(left, right).sum() / np.maximum(left, right).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.03


def shingle_set(text: str) -> frozenset:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def classes(pairs, nodes) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_near_duplicates_equal_all_pairs(table):
    """One large group of copies with edits of their own, most of which are alike only through
    the original, groups that are almost alike enough, and unrelated texts."""
    draw, texts = random.Random(11), []
    vocabulary = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]

    def edited(words: list[str], n: int) -> str:
        words = list(words)
        for i in draw.sample(range(len(words)), n):
            words[i] = draw.choice(vocabulary)
        return " ".join(words)

    for n_copies, edits in ((120, 4), (60, 7), (3, 2), (2, 1), (2, 5)):
        original = draw.choices(vocabulary, k=200)
        texts += [edited(original, edits) for _ in range(n_copies)] + [" ".join(original)]
    texts += [" ".join(draw.choices(vocabulary, k=80)) for _ in range(100)]
    texts += [texts[0].upper().replace(" ", ", ")] * 30 + ["short one"] * 2
    draw.shuffle(texts)
    sets = [shingle_set(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    found = group_near_duplicates(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(pairs, range(len(texts)))


def check_classes(table, texts: list[str]) -> None:
    """The classes are those of all pairs, and there are some."""
    random.Random(3).shuffle(texts)
    sets = [shingle_set(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    found = group_near_duplicates(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert pairs and {r.doc_id: r.class_id for r in found} == classes(pairs, range(len(texts)))


def changed(words: list[str], places: list[int], by: str) -> list[str]:
    """The words with those at ``places`` replaced by words of their own."""
    return [f"{by}x{i}" if i in places else w for i, w in enumerate(words)]


def test_edits_of_edits_in_a_large_group(table):
    """Each edit is like the original, and an edit of it is like the first edit only."""
    draw, original = random.Random(5), [f"w{i}" for i in range(200)]
    texts = [original]
    for k in range(80):
        places = draw.sample(range(6, 194, 6), 5)
        first = changed(original, places[:4], f"a{k}")
        texts += [first, changed(first, places[1:], f"b{k}")]
    check_classes(table, [" ".join(t) for t in texts])


def test_pairs_among_pages_that_share_much_text(table):
    """Pages of one template aren't alike, but each has one partner that is."""
    draw, template = random.Random(8), [f"w{i}" for i in range(600)]
    texts = []
    for k in range(150):
        places = draw.sample(range(6, 594, 6), 15)
        kept = changed(template, places[:3], f"a{k}")
        texts += [changed(kept, places[3:9], f"b{k}"), changed(kept, places[9:], f"c{k}")]
    check_classes(table, [" ".join(t) for t in texts])


def test_near_duplicates_of_odd_rows(table):
    docs = table([(5, None, 1), (4, " ", 1), (7, "A b", 1), (8, "a, B!", 1), (None, "a b", 1), (9, "c", 1), (9, "c", 1)],
                 "doc_id long, text string, class_id int")
    found = sorted((r.doc_id or 0, r.class_id) for r in group_near_duplicates(docs, by_count=True).collect())
    assert found == [(0, None), (4, 4), (5, 4), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_stay_apart(spark, table):
    draw = random.Random(4)
    a, b, c = (" ".join(draw.choices("abcdefghijklmnop", k=60)) for _ in range(3))
    rows = [(2, b), (6, a), (6, b), (None, c), (None, c), (None, a + " end"), (7, None), (7, "")]
    docs = table([(i, t, 1) for i, t in rows], "doc_id long, text string, _extra int")
    groups = group_near_duplicates(docs.select("doc_id", "text")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in groups) == [(0, 0)] * 3 + [(2, 2), (6, 2), (6, 6), (7, 7), (7, 7)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", b, c, a])


def test_components_of_chains_and_stars(table):
    draw = random.Random(2)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (300, 300)]
    pairs += [(draw.randint(400, 500), draw.randint(400, 500)) for _ in range(70)]
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    found = connected_components(table(pairs, "a long, b long")).collect()
    assert len(found) == len(nodes) and {r.node: r.component for r in found} == classes(
        [(a, b) for a, b in pairs if a != b], nodes)


def test_excess_is_shared_by_weight():
    assert share_out([10, 100, 100], [5, 2, 1], 210, 2) == pytest.approx([20, 190 * 2 / 3, 190 / 3])
    assert share_out([0, 0], [5, 2], 0, 2) == [0, 0] and share_out([], [], 0, 2) == []


def test_mixture_meets_its_targets(table):
    draw = random.Random(9)
    rows = [(i, draw.choice(["a", "a", "a", "b", "\u00e9", None, "empty"]), draw.choice([1, 5, 40, 900])) for i in range(4000)]
    rows = [(i, s, 0 if s == "empty" else n) for i, s, n in rows]
    docs = table(rows, "doc_id int, source string, size long")
    found = mix_sources(docs, "size", order=["doc_id"]).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    total = sum(n for *_, n in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 0.01 * total for s in target)
    again = mix_sources(docs.repartition(7), "size", order=["doc_id"]).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}
    assert mix_sources(docs.limit(0), "size").count() == 0


def test_word_count(table):
    rows = table(list(enumerate(ODD_TEXTS)), "i int, text string").withColumn("n", word_count("text")).collect()
    assert [r.n for r in rows] == [len(WORD.findall(t or "")) for t in ODD_TEXTS]


def test_tokens_equal_those_of_the_vocabulary(spark, sf001):
    texts = [r.text or "" for r in read_table(spark, sf001, "documents").collect()]
    texts += [t or "" for t in ODD_TEXTS] + ["it's  \u3000 \x85\u200b 12\u0663\n\n  x", " " * 300_000 + "x", "a" * 20_000]
    encode, plain = encoder(default_vocabulary())[0], Tokenizer.from_file(default_vocabulary())
    for text in texts:
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids, text[:50]


def test_pieces_join_to_the_documents(table):
    texts = [*ODD_TEXTS, "word " * 3000]
    docs = table(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "start_id").repartition(3)
    pieces = sorted(pack(docs, sequence_tokens=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == at and 0 < p.length <= 64 - p.offset
        at += p.length
    encode = encoder(default_vocabulary())[0]
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.start_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*encode(text or ""), 1] and {p.doc_tokens for p in own} == {len(ids)}
        assert [p.start for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    assert pack(docs.limit(0)).count() == 0


def test_pipeline_stages_take_effect(spark, table):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(2000)]
    long = [" ".join(draw.choices(words, k=120)) for _ in range(6)]
    rows = [(1, long[0], "en", "a", 0), (2, long[0] + " end", "en", "a", 0), (3, "too short", "en", "a", 0), (4, None, None, None, None),
            (5, long[1] + " mail x@y.de", "en", "b", 0), (None, long[2], "en", None, 0), (6, long[3], "en", "b", 0), (6, long[3], "en", "b", 0)]
    docs = table(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = table([(1, 1, 0)], "doc_id long, quality int, toxic int")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-test"
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert sorted(r.doc_id or 0 for r in good.collect()) == [0, 1, 2, 5, 6, 6]
    single = corpus_pipeline.keep_one_of_each_group(spark, good, folder)
    assert sorted(r.doc_id or 0 for r in single.collect()) == [0, 1, 5, 6]
    clean = corpus_pipeline.mask_people(spark, single, folder)
    assert clean.where("doc_id = 5").first().text.endswith(" mail <EMAIL>")
    mixed = corpus_pipeline.mix(spark, clean, folder)
    assert mixed.columns == docs.columns and max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert corpus_pipeline.run(spark, folder).count() > 0
    docs.limit(0).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
