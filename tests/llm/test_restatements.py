"""Corpus operators against plain restatements of what they compute, and the reading of token files."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tapewire.llm import near_copies, quality, sharding, token_files, url_filter, vector_search


def test_fingerprint_bit_by_bit(monkeypatch):
    monkeypatch.setattr(near_copies, "HASHES_AT_ONCE", 5)
    rng = random.Random(2)
    for count in (1, 2, 3, 4, 9, 60):
        words = rng.choices(["Ab", "cÉ", "x.", "ab", " y"], k=count)
        low = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        shingles = [" ".join(low[i : i + 3]) for i in range(max(1, count - 2))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        expected = 0
        for bit in range(64):
            if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes):
                expected += 2**bit
        assert near_copies.fingerprint("\t \n".join(words).encode(), 3) == expected


def test_trees_walked_node_by_node():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 6))
    model = quality.fit_trees(rows, (rows[:, 0] * rows[:, 3] > 0.1).astype(float), trees=7, depth=3)
    for row, score in zip(rows, model.scores(rows)):
        total = model.start
        for feature, threshold, value in zip(model.feature, model.threshold, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_url_scores_equal_a_plain_naive_bayes(spark):
    rng = random.Random(3)
    kinds = ["red", "blue", "green", "shop", "news"]
    urls = [f"http://{rng.choice(kinds)}.{rng.choice(['org', 'com'])}/{'/'.join(rng.choices(kinds, k=rng.randint(1, 4)))}" for _ in range(200)]
    words = spark.createDataFrame([(k, 100) for k in [*kinds, "org", "com"]], "word string, count long")
    rules = [("block", "org/red"), ("allow", "org/blue"), ("block", "shop.com/")]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, words).collect()

    def tokens(r):
        return [("host", w) for w in r.host.split(".")] + [("path", w) for w in r.path.split("/") if w]

    decided, counts = Counter(), {"block": Counter(), "allow": Counter()}
    for r in got:
        if r.rule:
            decided[r.verdict] += 1
            counts[r.verdict].update(tokens(r))
    known = set(counts["block"]) | set(counts["allow"])

    def likelihood(verdict, r):
        total = counts[verdict].total() + len(known) + 1
        return math.log(decided[verdict] + 1) + sum(math.log((counts[verdict][t] + 1) / total) for t in tokens(r) if t in known)

    assert len(got) == 200 and len(decided) == 2 and sum(decided.values()) < 200
    for r in got:
        assert r.score == pytest.approx(likelihood("block", r) - likelihood("allow", r), abs=1e-6)


def test_differencing_is_near_the_best_split():
    rng = random.Random(4)
    for _ in range(40):
        sizes = [rng.randint(1, 60) for _ in range(8)]
        splits = itertools.product(range(3), repeat=len(sizes))
        sums = ([sum(s for s, part in zip(sizes, split) if part == p) for p in range(3)] for split in splits)
        best = min(max(s) for s in sums)
        found = sharding.difference([[s, 0, 0] for s in sizes])[1]
        # What the method guarantees for three parts: 4/3 - 1/(3 * 3) of the best.
        assert best <= max(found) <= best * 11 / 9


def test_bounds_spare_pairs_of_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.integers(-400, 400, (12, 8))
    vectors = centres[rng.integers(0, 12, 2400)] + rng.integers(-6, 7, (2400, 8))
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    searched, search = [], vector_search._search

    def counted(pairs, *args, **kwargs):
        searched.append(pairs.selectExpr("sum(length(ids) / 8 * length(query_ids) / 8)").first()[0])
        return search(pairs, *args, **kwargs)

    monkeypatch.setattr(vector_search, "_search", counted)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_matches(table, table.where("id % 20 = 0"), k=5).collect()}
    for q in range(0, 2400, 20):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    assert sum(searched) < 0.5 * 120 * 2400


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_files_are_read_in_blocks(spark, tmp_path, monkeypatch, id_bytes):
    monkeypatch.setattr(token_files, "TASK_BYTES", 100)
    rng = random.Random(9)
    end = 60_000
    files = {"a b%20.bin": [rng.choice([1, 2, end]) for _ in range(333)], "c=1.bin": [5] * 70, "none.bin": [], "e.bin": [end] * 16}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, f"<u{id_bytes}").tobytes())
    blocks = token_files.read_token_files(spark, str(tmp_path), id_bytes, block_tokens=8)
    assert blocks.count() == 42 + 9 + 2
    found = token_files.find_documents(blocks, end).collect()
    for name, ids in files.items():
        own = sorted((r.document, r.start, r.length, r.closed) for r in found if r.file.endswith(f"/{name}"))
        starts = [0] + [i + 1 for i, x in enumerate(ids) if x == end]
        stops = starts[1:] + [len(ids)]
        assert own == [(n, a, b - a, n < len(starts) - 1) for n, (a, b) in enumerate(zip(starts, stops)) if b > a]


def test_a_file_that_ends_within_an_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\0" * 7)
    with pytest.raises(Exception, match="ends within an id"):
        token_files.read_token_files(spark, str(tmp_path / "cut.bin")).collect()


def test_no_urls_and_no_tokens(spark):
    words = spark.createDataFrame([], "word string, count long")
    pages = spark.createDataFrame([], "page_id long, url string, host string, rule string, words string")
    assert url_filter.judge_urls(pages, [("block", "org/")], words).collect() == []
    blocks = spark.createDataFrame([], "file long, block long, start long, ids binary, ends string")
    assert token_files.find_documents(blocks, 9).collect() == []
