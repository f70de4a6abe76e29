"""Near duplicates by shingles against brute force, on made-up texts."""

import random
import re

import numpy as np
import pytest

from tapewire.llm.near_duplicates import SLOTS, near_duplicates, shingle_set, signatures

DOCS = "doc_id long, text string, component_id string, kept string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Groups by comparing every two rows."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {}
    for (doc_id, _), r in zip(rows, root):
        smallest[r] = min(doc_id, smallest.get(r, doc_id))
    return sorted((doc_id, len(s), smallest[r], doc_id == smallest[r]) for (doc_id, _), s, r in zip(rows, sets, root))


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "ONE ", "one two", "É x y z", "é x y z", "a b c d e", "A B C D E", "a b c d e f"]
    for size in (60, 90, 200, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [changed(rng, base, n) for n in (0, 0, 1, 1, 2, 3, 5, 8)]
    return texts


# With nothing compared at once, all groups are first merged by leaders.
@pytest.mark.parametrize("compared", [64, 0])
def test_groups_match_brute_force(spark, compared):
    rows = [(i * 7 % 101, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    got = near_duplicates(docs, compared=compared).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


@pytest.mark.parametrize("compared", [64, 0])
def test_a_dense_crowd_and_its_outliers(spark, compared):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    rows = [(1000 + i, changed(rng, base, 1 + i % 3)) for i in range(150)]
    got = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in rows], DOCS), compared=compared).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    agreed = []
    for _ in range(200):
        pool = rng.integers(0, 2**63, 120, dtype=np.uint64)
        a, b = signatures([pool[:100], pool[20:]])
        agreed.append((a == b).mean())
    assert abs(np.mean(agreed) - 80 / 120) < 0.01
    independent = np.sqrt(80 / 120 * 40 / 120 / SLOTS)
    assert np.std(agreed) < independent


def test_a_signature_does_not_depend_on_its_company():
    sets = [shingle_set(" ".join(f"{n}-{i}" for i in range(n)).encode(), 5) for n in (1, 7, 900, 30)]
    together = signatures(sets)
    for one, row in zip(sets, together):
        assert (signatures([one])[0] == row).all()
        halves = [one[: len(one) // 2], one[len(one) // 2 :]]
        assert (np.minimum.reduce([signatures([h])[0] for h in halves if len(h)]) == row).all()


def test_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f", "", ""), (4, "a b c d e f", "", ""), (None, None, "", ""), (4, "a b c d e f", "", "")]
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    assert len(got) == 4
    assert set(got) == {(4, 4, True), (None, 4, False), (None, None, True)}
    assert near_duplicates(spark.createDataFrame([], DOCS)).collect() == []
