"""Stretches of text that repeat the same words over and over.

A run is a stretch of words in which each equals the one a period before it, and
that cannot be made longer.  Only runs of at least ``MIN_REPEATS`` periods count.

Each run of two periods or more holds a Lyndon word as long as its period: the
longest Lyndon word from some place on, in the order of the words or in the
reverse order.  So the longest Lyndon word from every place, in both orders, gives
all candidates.  How far a candidate's period holds to the right and left are
longest common extensions of two suffixes, or of two prefixes.  These are depths
of lowest common ancestors in the suffix trees of the text and of its reversal,
found in constant time from a tour of each tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package

MIN_REPEATS = 4
MIN_WORDS = 6
# Times that a stretch is cut further at its rare words before its trees are built.
CUTS = 8

RUN = "struct<start: long, length: long, period: long>"


class SuffixTree:
    """Suffix tree of positive integers, by Ukkonen's method, for longest common extensions.

    An end mark, 0, is added to the text; it sorts before all others.
    """

    def __init__(self, text: list[int]):
        self.text = text = [*text, 0]
        self.width = max(text) + 1
        self._build(text)
        self.places, lows = self._tour()
        # Least value of each stretch of 1, 2, 4, ... neighbours.
        self.least = [lows]
        while (half := 1 << len(self.least) - 1) * 2 <= len(lows):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _build(self, text: list[int]) -> None:
        n, width = len(text), self.width
        # Edges by node and first word; each node has the edge that leads to it and a suffix link.
        child: dict[int, int] = {}
        start, stop, link = [0], [0], [0]
        node = edge = length = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    end = node
                else:
                    span = min(stop[below], i + 1) - start[below]
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    middle = start[below] + length
                    if text[middle] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    end = child[key] = len(start)
                    start.append(start[below])
                    stop.append(middle)
                    link.append(0)
                    start[below] = middle
                    child[end * width + text[middle]] = below
                    child[end * width + word] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = end
                unlinked = end if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.child, self.start, self.stop = child, start, stop

    def _tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Place of each suffix among the leaves, and the least depth on the way from each leaf to the next.

        With ``reverse``, words are sorted the other way round; the end mark stays first.
        """
        start, stop, n = self.start, self.stop, len(self.text)
        node, word = np.divmod(np.fromiter(self.child, np.int64, len(self.child)), self.width)
        order = np.lexsort((np.where(word > 0, self.width - word, 0) if reverse else word, node))
        first = np.searchsorted(node[order], np.arange(len(start) + 1)).tolist()
        nodes = np.fromiter(self.child.values(), np.int64, len(self.child))[order].tolist()
        places, lows = [0] * n, []
        waiting, low = [(0, 0)], n
        while waiting:
            at, depth = waiting.pop()
            low = min(low, depth)
            depth += stop[at] - start[at]
            if stop[at] == n:
                places[n - depth] = len(lows)
                lows.append(low)
                low = n
            else:
                waiting.extend((below, depth) for below in reversed(nodes[first[at] : first[at + 1]]))
        return np.array(places), np.array(lows[1:], dtype=np.int32)

    def ranks(self, reverse: bool) -> list[int]:
        """Place of each suffix in order, or in the order that sorts words the other way round."""
        return (self._tour(reverse=True)[0] if reverse else self.places).tolist()

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the suffixes from ``a`` and from ``b`` (never the same) begin with alike."""
        left, right = self.places[a], self.places[b]
        left, right = np.minimum(left, right), np.maximum(left, right)
        level = np.frexp((right - left).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][left[at]], self.least[k][right[at] - (1 << int(k))])
        return out


def lyndon_ends(ranks: list[int]) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix.  The last rank is the end mark's."""
    n = len(ranks) - 1
    ends = [n] * n
    for i in range(n - 1, -1, -1):
        j, rank = i + 1, ranks[i]
        while j < n and ranks[j] > rank:
            j = ends[j]
        ends[i] = j
    return np.array(ends, dtype=np.int64)


def _repetitive(words: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches that can hold runs, with where they start.

    Each word of a run occurs in it at least ``repeats`` times.  So no run reaches
    over a word that is rarer in its stretch, and stretches are cut there.
    """
    waiting = [(0, words, 0)]
    while waiting:
        at, part, cuts = waiting.pop()
        if len(part) < least:
            continue
        _, numbered, counts = np.unique(part, return_inverse=True, return_counts=True)
        often = counts[numbered] >= repeats
        if often.all() or cuts == CUTS:
            yield at, numbered + 1
            continue
        edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
        waiting.extend((at + a, part[a:b], cuts + 1) for a, b in edges.reshape(-1, 2).tolist())


def find_runs(words: np.ndarray, repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> np.ndarray:
    """``start, length, period`` of every run in ``words`` (integers), a row each, by start and period.

    A run has ``repeats`` (two at least) periods or more, and ``least`` words or more.
    """
    found = [np.empty((0, 3), np.int64)]
    for at, part in _repetitive(words, repeats, least):
        n, text = len(part), part.tolist()
        ahead, back = SuffixTree(text), SuffixTree(text[::-1])
        begin = np.arange(n)
        for reverse in (False, True):
            end = lyndon_ends(ahead.ranks(reverse))
            period = end - begin
            start = begin - back.common(n - begin, n - end)
            length = end + ahead.common(begin, end) - start
            kept = (length >= repeats * period) & (length >= least)
            found.append(np.stack([start + at, length, period], axis=1)[kept])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(
    docs: DataFrame, repeats: int = MIN_REPEATS, least: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists each run's first word (counted from 0), length and period in
    words, by start, then period.  ``collapsed`` is the text with each run cut down
    to its first period, its words joined by one space.  NULL and empty texts have no
    runs and collapse to an empty text.  Repeated rows each give a row, and an
    empty table gives none.  Memory for the trees grows with the longest repetitive stretch.
    """
    ship_package(docs.sparkSession)

    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts:
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
            found = find_runs(ids, repeats, least)
            if len(found):
                kept = np.ones(len(words), bool)
                for start, length, period in found.tolist():
                    kept[start + period : start + length] = False
                words = compress(words, kept)
            runs.append(found)
            collapsed.append(b" ".join(words))
        ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
        rows = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
        fields = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
        kept_text = pa.array(collapsed, pa.binary()).view(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, fields), kept_text], ["runs", "collapsed"])

    found = F.arrow_udf(search, f"struct<runs: array<{RUN}>, collapsed: string>")(F.col(text_column).cast("binary"))
    return docs.select(F.col(id_column).alias("doc_id"), found.alias("_found")).select("doc_id", "_found.*")
