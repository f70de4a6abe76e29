"""Allowing and blocking URLs by rules, and by what the rules teach about other URLs.

Rules name a host and the start of a path.  A URL that no rule fits is judged by
the words in it: host names and path parts are split into words and whole
numbers, and a naive Bayes model, which learned from the URLs that rules decide,
scores those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.plans.storage import checkpoint

ALLOW, BLOCK = "allow", "block"
# Letters of the longest word that a name is split into.
LONGEST_WORD = 24


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest of ``rules`` (verdict, rule) that fits, else NULL.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the
    path starts with ``/en/``.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def text_words(text: Column) -> Column:
    """The lower-case words of a text or web page, without markup, scripts and styles.

    What is never closed ends with the page, so each part of it is looked at once.
    """
    bare = F.regexp_replace(text, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)", " ")
    return F.regexp_extract_all(F.lower(bare), F.lit(r"[\p{L}]+"), F.lit(0))


def word_counts(texts: DataFrame, text_column: str) -> DataFrame:
    """``word, count`` for every word in the texts."""
    return checkpoint(texts.select(F.explode(text_words(F.col(text_column))).alias("word")).groupBy("word").count())


class Splitter:
    """Splits names that are written together into the most likely words.

    ``counts`` needs only the words that may occur in the names, if ``total``
    gives the number of all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        self.total = (sum(counts.values()) if total is None else total) + 1
        self.costs = {w: math.log(self.total / n) for w, n in counts.items()}

    def _cost(self, word: str) -> float:
        """Minus the log of a word's chance; each letter makes an unknown word ten times less likely."""
        known = self.costs.get(word)
        return math.log(self.total) + len(word) * math.log(10) if known is None else known

    def split(self, name: str) -> tuple[str, ...]:
        """Viterbi: the cheapest way to reach each letter, from the cheapest ways to those before it."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - LONGEST_WORD), end)
            best.append(min((best[start][0] + self._cost(name[start:end]), start) for start in starts))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


def names_in(text: Column) -> Column:
    """The runs of letters, in lower case, and of digits in a host or path."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{Nd}+"), F.lit(0))


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, words`` for every row of ``names(name)``; numbers stay whole.

    Each name is split with the counts of those of ``words(word, count)`` that
    it contains.
    """
    total = words.agg(F.sum("count")).first()[0] or 0

    def pieces(found: pa.Array) -> pa.Array:
        cut = (
            {n[start:end] for start in range(len(n)) for end in range(start + 1, min(len(n), start + LONGEST_WORD) + 1)}
            for n in found.to_pylist()
        )
        return pa.array([sorted(c) for c in cut], pa.list_(pa.string()))

    def split(found: pa.Array, known: pa.Array) -> pa.Array:
        counts = ({k["word"]: k["count"] for k in ks or ()} for ks in known.to_pylist())
        return pa.array([Splitter(c, total).split(n) for n, c in zip(found.to_pylist(), counts)], pa.list_(pa.string()))

    number = F.col("name").rlike(r"^\p{Nd}")
    letters = checkpoint(names.where(~number).withColumn("id", F.monotonically_increasing_id()))
    cut = letters.select("id", F.explode(F.arrow_udf(pieces, "array<string>")("name")).alias("word"))
    known = cut.join(words, "word").groupBy("id").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    spelled = letters.join(known, "id", "left").select("name", F.arrow_udf(split, "array<string>")("name", "known").alias("words"))
    return spelled.union(names.where(number).select("name", F.array("name")))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    words: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``words(word, count)`` is a table of known words, of any size.  ``score`` is the
    model's log-odds for blocking; it decides where no rule fits, and a tie
    allows.  NULL URLs and those without ``://`` have an empty host and path and
    are judged by how often rules block.  Repeated rows get equal verdicts.
    """
    ship_package(pages.sparkSession)
    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = checkpoint(parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    counts = [F.count_if(F.col("rule.verdict") == v).alias(v) for v in (BLOCK, ALLOW)]
    blocked, allowed = judged.agg(*counts).first()
    prior = math.log((blocked + 1) / (allowed + 1))

    # Each distinct host and path is split and scored once.
    places = F.array(*(F.struct(F.lit(p).alias("place"), F.col(p).alias("text")) for p in ("host", "path")))
    texts = checkpoint(
        judged.select("rule", F.explode(places).alias("_at"))
        .groupBy("_at.place", "_at.text")
        .agg(*counts)
        .withColumn("id", F.monotonically_increasing_id())
    )
    named = checkpoint(texts.select("id", "place", BLOCK, ALLOW, F.explode(names_in(F.col("text"))).alias("name")))
    spelled = checkpoint(split_names(named.select("name").distinct(), words))
    found = checkpoint(
        named.join(spelled, "name").select("id", "place", BLOCK, ALLOW, F.explode("words").alias("word"))
    )
    learned = found.groupBy("place", "word").agg(F.sum(BLOCK).alias("_block"), F.sum(ALLOW).alias("_allow"))
    # Words that no rule has decided about say nothing.
    seen = checkpoint(learned.where("_block + _allow > 0"))
    blocked, allowed, kinds = (n or 0 for n in seen.agg(F.sum("_block"), F.sum("_allow"), F.count("*")).first())
    base = math.log((allowed + kinds + 1) / (blocked + kinds + 1))
    odds = F.log((F.col("_block") + 1) / (F.col("_allow") + 1)) + base
    told = found.join(seen, ["place", "word"]).groupBy("id").agg(F.sum(odds).alias("odds"))
    scores = checkpoint(texts.join(told, "id", "left").select("place", "text", F.coalesce("odds", F.lit(0.0)).alias("odds")))
    for place in ("host", "path"):
        own = scores.where(F.col("place") == place).select(F.col("text").alias(place), F.col("odds").alias(f"{place}_odds"))
        judged = judged.join(own, place)

    # Rounded, so that the order of adding cannot tip a tie.
    score = F.round(F.lit(prior) + F.col("host_odds") + F.col("path_odds"), 9)
    guess = F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)
    return judged.withColumn("score", score).select(
        "page_id", "host", "path", "rule.rule", F.coalesce("rule.verdict", guess).alias("verdict"), "score"
    )
