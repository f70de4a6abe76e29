"""Shards, source mix and packing: what each promises, on made-up documents."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewire.llm.mixing import cycled_weights, mix_sources, word_counts
from tapewire.llm.packing import pack_documents, plan_patterns
from tapewire.llm.sharding import balanced_parts, difference, shard_documents
from tapewire.llm.tokens import token_ids

DOCS = "doc_id long, text string, source string, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_docs(n=400):
    rng = random.Random(1)
    rows = [(i, " ".join(["Word,"] * int(rng.lognormvariate(4, 1))), rng.choice(["b", "a", None]), "") for i in range(n)]
    return rows + [(n, None, "a", ""), (n + 1, "", None, ""), (n + 2, "x" * 100_000, "b", ""), rows[0], rows[0]]


def test_differencing_places_every_part():
    groups = [[8, 0, 0], [7, 0, 0], [6, 0, 0], [5, 0, 0], [4, 0, 0]]
    places, sums = difference(groups)
    assert sorted(sums) == [8, 11, 11]
    again = [0, 0, 0]
    for group, place in zip(groups, places):
        assert sorted(place) == [0, 1, 2]
        for part, size in enumerate(group):
            again[place[part]] += size
    assert again == sums


def test_bundles_stay_balanced(spark):
    groups = spark.range(3000).selectExpr("cast(id as string) member", "1 + id * id % 977 size")
    sums = [r[1] for r in balanced_parts(groups, 7, bundle=50).join(groups, "member").groupBy("part").sum("size").collect()]
    assert len(sums) == 7 and max(sums) - min(sums) < 977


def test_shards(spark):
    rows = made_up_docs()
    got = shard_documents(spark.createDataFrame(rows, DOCS), shards=4).collect()
    assert len(got) == len(rows)
    slots, shards = {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert next(r.size for r in got if r.doc_id == 400) == 1


def test_mix_meets_targets_and_repeats(spark):
    sized = word_counts(spark.createDataFrame(made_up_docs(), DOCS))
    first, second = (sorted(mix_sources(sized, cycled_weights(sized), batch=64).collect(), key=str) for _ in range(2))
    assert first == second and len(first) == 405
    total = sum(r.size for r in first)
    targets = {r.source: r.target for r in first}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        taken = sum(r.size * r.copies for r in first if r.source == source)
        assert abs(taken - target) < 0.02 * target
    assert max(r.copies for r in first) <= 3


def test_small_sources_meet_targets_beside_a_large_one(spark):
    rng = random.Random(3)
    sources = {"large": 5000} | {f"small {n}": 20 for n in range(8)}
    rows = [(i, s, int(rng.lognormvariate(5, 1)) + 1) for s, n in sources.items() for i in range(n)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([(s, n + n // 5000 * 1000) for s, n in sources.items()], "source string, weight long")
    got = mix_sources(sized, weights).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(got) == 9
    assert all(abs(r.taken - r.target) < 0.005 * r.target for r in got)


def test_word_lookup_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["It's, a TEST. x.. é, it's. 42.5,\x0b\x1cÉa b", "<|endoftext|> A", "<|ENDOFTEXT|>", "a b , .", "", "!!. $%, …. “x”,"]
    for text in texts:
        ids = np.frombuffer(token_ids(text.encode(), TOKENIZER), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def least_bins(counts, capacity, small):
    """Martello and Toth's lower bound: what large items leave over, those from ``small`` on can fill."""
    alone = sum(n for s, n in counts.items() if s > capacity - small)
    large = {s: n for s, n in counts.items() if capacity / 2 < s <= capacity - small}
    room = sum((capacity - s) * n for s, n in large.items())
    rest = sum(s * n for s, n in counts.items() if small <= s <= capacity / 2)
    return alone + sum(large.values()) + max(0, -(-(rest - room) // capacity))


def test_patterns_hold_every_item():
    rng = random.Random(2)
    counts = {s: rng.randint(0, 500) for s in range(1, 65)}
    plan = plan_patterns(counts, 64)
    placed = dict.fromkeys(counts, 0)
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        for s, n in pattern.items():
            placed[s] += n * times
    assert all(placed[s] >= counts[s] for s in counts)
    used = sum(times for _, times in plan)
    assert used <= 1.01 * max(least_bins(counts, 64, small) for small in range(33)) + 1
    assert plan_patterns({}, 64) == []


def test_packing_round_trip(spark):
    rows = made_up_docs()
    got = pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    sequences, covered = {}, {}
    for p in got:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        covered[p.doc_id] = covered.get(p.doc_id, 0) + p.length
    assert covered == {i: len(x) * (3 if i == 0 else 1) for i, x in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    sized = word_counts(empty)
    assert shard_documents(empty).collect() == mix_sources(sized, cycled_weights(sized)).collect() == []
    assert pack_documents(empty, TOKENIZER).collect() == []
