"""Exact and near copies against brute force, on made-up texts."""

import hashlib
import random
import re

import pytest

from tapewire.llm.exact_copies import exact_copies
from tapewire.llm.near_copies import fingerprint, fingerprint_links, near_copies

DOCS = "doc_id long, text string, kept string"


def made_up_texts():
    rng = random.Random(3)
    words = ["ab", "cd", "é", "f", "😀x"]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 9, 40, 41, 300)]
    texts += [t.replace(" ", "\n\t") for t in texts] + [t + " ab" for t in texts[3:5]]
    return texts + ["", None, " \t", "aaaa", "aaaaaaaa", "aaaaaaaaaaaa"] + texts[:3]


def test_exact_copies_match_a_dictionary(spark):
    rows = list(enumerate(made_up_texts()))
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    got = exact_copies(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS), block_chars=4).collect()
    assert len(got) == len(rows)
    for r in got:
        key = re.sub(r"[\x20\x09-\x0D]", "", rows[r.doc_id][1] or "")
        keep = min(groups[key])[1]
        digest = hashlib.sha256(key.encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(groups[key]), keep == r.doc_id, digest)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b", ""), (1, "a b", ""), (None, "ab c", ""), (None, "abc ", ""), (5, "ab", "")]
    got = {(r.doc_id, r.chars): (r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[(1, 3)] == (1, 3, True)
    assert got[(5, 2)] == (1, 3, False)
    assert got[(None, 4)] == (None, 2, True)


@pytest.mark.parametrize("crowded", [4096, 1])
def test_links_are_all_pairs_within_three_bits(spark, crowded):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (0, 1, 2, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), crowded).collect()
    mask = (1 << 64) - 1
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & mask).bit_count() <= 3}
    assert {frozenset((r.a, r.b)) for r in got} == expected


def test_near_copies_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(7, long, ""), (3, long.upper(), ""), (9, None, ""), (8, " ", ""), (8, "", ""), (4, "one two", "")]
    got = {(r.doc_id, r.component_id, r.fingerprint) for r in near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    of_long = f"{fingerprint(long.encode(), 3):016x}"
    assert {(7, 3, of_long), (3, 3, of_long), (9, 8, "0" * 16), (8, 8, "0" * 16)} < got
    assert len(got) == 5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_copies(empty).collect() == near_copies(empty).collect() == []
