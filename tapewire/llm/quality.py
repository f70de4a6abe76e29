"""Quality scores of documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.plans.storage import checkpoint

# Labelled rows that the trees learn from, about; more are thinned out evenly.
TRAINING_ROWS = 20_000

_CLASSES = np.zeros((256, 7))
for _n, _bytes in enumerate(
    (range(65, 91), range(97, 123), range(128, 256), range(48, 58), b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n")
):
    _CLASSES[list(_bytes), _n] = 1


def text_statistics(text: bytes | None) -> list[float]:
    """Statistics of a UTF-8 text; NULL counts as empty."""
    text = text or b""
    words = text.split()
    kinds = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _CLASSES
    upper, lower, other, digits, points, symbols, lines = kinds.tolist()
    count, size = max(1, len(words)), max(1, len(text))
    letters = max(1.0, upper + lower + other)
    repeats = Counter(words)
    top = [n for _, n in repeats.most_common(5)]
    marked = sum(n for w, n in repeats.items() if not w[-1:].isalpha() and w[-1] < 128 and w[-1:] not in b".,;:?")
    ended = sum(n for w, n in repeats.items() if w[-1:] == b".")
    capital = sum(n for w, n in repeats.items() if w[:1].isupper())
    single = sum(n == 1 for n in repeats.values())
    same = sum(a == b for a, b in zip(words, words[1:]))
    rows = text.split(b"\n")
    return [
        float(np.log1p(len(text))),
        float(np.log1p(len(words))),
        len(text) / count,
        upper / letters,
        other / letters,
        digits / size,
        points / size,
        symbols / size,
        float(np.log1p(lines)),
        len(set(rows)) / len(rows),
        len(repeats) / count,
        single / count,
        top[0] / count if top else 0.0,
        sum(top) / count,
        marked / count,
        ended / count,
        capital / count,
        same / count,
    ]


def _stacked(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def statistics_of(text: Column) -> Column:
    """``text_statistics`` of a text column, as ``array<double>``."""

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(measure, "array<double>")(text.cast("binary"))


@dataclass
class Trees:
    """Complete binary trees, one per row; the children of node i are 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row, all trees walked down together."""
        total = np.full(len(rows), self.start)
        if len(self.feature):
            tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
            node = np.zeros((len(rows), len(tree)), dtype=np.int64)
            for _ in range(int(np.log2(self.value.shape[1] + 1)) - 1):
                right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
                node = 2 * node + 1 + right
            total = total + self.value[tree, node].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 5.0
) -> Trees:
    """Gradient boosting on histograms of the features' quantile bins.

    With no labels every score is 0.5; with labels of one kind, near that label.
    """
    inner, nodes = 2**depth - 1, 2 ** (depth + 1) - 1
    rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    if len(np.unique(labels)) < 2:
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, nodes)))
    features = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(features)], axis=1)
    made = Trees(start, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, nodes)))
    total = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * features + np.arange(features)) * bins + binned
            shape = (width, features, bins)
            sums = [
                np.bincount(cells.ravel(), np.repeat(x, features), width * features * bins).reshape(shape).cumsum(2)
                for x in (gradient, weight)
            ]
            all_gradient, all_weight = (s[:, :, -1:] for s in sums)
            gain = (
                sums[0] ** 2 / (sums[1] + ridge)
                + (all_gradient - sums[0]) ** 2 / (all_weight - sums[1] + ridge)
                - all_gradient**2 / (all_weight + ridge)
            )[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-6
            feature, cut = np.divmod(best, bins - 1)
            made.feature[t, first : first + width] = feature
            made.threshold[t, first : first + width] = np.where(split, edges[cut, feature], np.inf)
            own = node - first
            node = 2 * node + 1 + (split[own] & (binned[np.arange(len(rows)), feature[own]] > cut[own]))
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, weight, 2**depth) + ridge)
        made.value[t, inner:] = value
        total += value[leaf]
    return made


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column | None = None,
    training_rows: int = TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the chance that its label is 1.

    The trees learn from the documents in ``labels(doc_id, label)``, thinned out
    to about ``training_rows`` by a hash of the id.  ``held_out`` is a condition
    on ``doc_id`` for labels that must not be learned.  NULL labels are left out.
    NULL and empty texts are scored alike.  Repeated rows get equal scores.
    """
    ship_package(docs.sparkSession)
    measured = checkpoint(
        docs.select(F.col(id_column).alias("doc_id"), statistics_of(F.col(text_column)).alias("statistics"))
    )
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    if held_out is not None:
        known = known.where(~held_out)
    count = known.count()
    if count > training_rows:
        share = 1_000_000 * training_rows // count
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    sample = measured.join(known, "doc_id").select("doc_id", "statistics", "label").orderBy("doc_id").toArrow()
    examples = sample.column("statistics").combine_chunks()
    rows = _stacked(examples) if len(sample) else np.zeros((0, 1))
    model = fit_trees(rows, sample.column("label").to_numpy().astype(np.float64))

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_stacked(statistics)) if len(statistics) else [], pa.float64())

    return measured.select("doc_id", F.arrow_udf(score, "double")("statistics").alias("score"))
