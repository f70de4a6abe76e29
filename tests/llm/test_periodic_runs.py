"""Runs of repeated words against a search over all periods, on made-up texts."""

import random

import numpy as np
import pytest

from tapewire.llm.jobs import run_reports
from tapewire.llm.periodic_runs import SuffixTree, find_runs, periodic_runs

DOCS = "doc_id long, text string, runs string, length long"


def all_runs(words, repeats, least):
    """Every run, by following each period from left to right."""
    found, n = [], len(words)
    for period in range(1, n // repeats + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            stretch = words[at : at + length]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > at and length >= max(least, repeats * period) and not shorter:
                found.append([at, length, period])
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words, kinds = [], rng.choice([1, 2, 3, 6])
    for _ in range(rng.randrange(8)):
        unit = [rng.randrange(kinds) for _ in range(rng.randrange(1, 6))]
        words += unit * rng.randrange(1, 8) + [rng.randrange(kinds + 2)]
    return words


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 2), (3, 1)])
def test_runs_match_a_search_over_all_periods(repeats, least):
    rng = random.Random(repeats)
    for _ in range(700):
        words = made_up_words(rng)
        assert find_runs(np.array(words, dtype=np.int64), repeats, least).tolist() == all_runs(words, repeats, least)


def test_common_extensions():
    rng = random.Random(6)
    text = [rng.randrange(1, 4) for _ in range(80)]
    pairs = [(a, b) for a in range(81) for b in range(81) if a != b]
    a, b = np.array(pairs).T

    def common(x, y):
        return next((k for k in range(81) if x + k >= 80 or y + k >= 80 or text[x + k] != text[y + k]), 0)

    assert SuffixTree(text).common(a, b).tolist() == [common(x, y) for x, y in pairs]


def test_long_repetitive_texts():
    words = np.array(list(range(400)) * 50 + [7] * 20_000, dtype=np.int64)
    assert find_runs(words).tolist() == [[0, 20_000, 400], [20_000, 20_000, 1]]


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "x\n" + "a  b " * 5 + "c"), (2, None), (3, " \t"), (None, "ha " * 9), (None, "ha " * 9), (4, "É é " * 2), (5, "no " * 5)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in rows], DOCS)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert got == [
        (1, [(1, 10, 2)], "x a b c"), (2, [], ""), (3, [], ""), (None, [(0, 9, 1)], "ha"), (None, [(0, 9, 1)], "ha"),
        (4, [], "É é É é"), (5, [], "no no no no no"),
    ]
    assert periodic_runs(spark.createDataFrame([], DOCS)).collect() == []


def test_the_strongest_run_is_reported(spark):
    text = "a b " * 4 + "x " + "c d e " * 5 + "y " + "f g " * 5 + "z"
    none, best = run_reports(spark.createDataFrame([(1, "a b", "", 0), (2, text, "", 0)], DOCS)).orderBy("doc_id").collect()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (3, 9, 15, 3, 5000)
