"""Rank documents for text queries by the words they share.

Each part of the documents has one list per query word: the documents that hold
it, and what it adds to their scores. A query first sums up its short lists,
word by word. The sums then act as one more list among the long ones, which are
read document by document: every list has an upper bound for each range of
documents, and a document is only looked up where the bounds leave it a chance
to get among the best.
"""

from __future__ import annotations

import dataclasses
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yoydash.sources.sinks import materialize

#: Turns ASCII letters to lower case and all other ASCII characters but digits to spaces.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Characters of query texts that are answered together in one pass over the documents, about.
BLOCK = 2 ** 24

#: Documents that share one bound in a list.
RANGE = 1024

#: A list is short if it holds at most this share of the documents.
SHORT = 1 / 32


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and all that is not ASCII."""
    return text.translate(FOLD).split() if text else []


@dataclasses.dataclass
class Best:
    """The ``k`` best documents of one query so far."""

    k: int
    scores: np.ndarray = dataclasses.field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = dataclasses.field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def needed(self) -> int:
        """The smallest score that can still get in; ties do, as their ids may be smaller."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


class List:
    """Documents by place, what each gets, and the largest of it in each range of documents."""

    def __init__(self, places: np.ndarray, gains: np.ndarray, ranges: int):
        self.places, self.gains = places, gains
        self.starts = np.searchsorted(places, np.arange(ranges + 1) * RANGE)
        self.bounds = np.zeros(ranges, np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            self.bounds[filled] = np.maximum.reduceat(gains, self.starts[filled])

    def within(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[part], self.starts[part + 1])
        return self.places[own], self.gains[own]


class Shard:
    """The lists of some documents."""

    def __init__(self, ids: np.ndarray, places: np.ndarray, words: np.ndarray, gains: np.ndarray):
        self.ids, self.ranges = ids, -(-len(ids) // RANGE)
        order = np.lexsort((places, words))
        self.places, self.gains = places[order], gains[order]
        found, starts = np.unique(words[order], return_index=True)
        ends = np.append(starts[1:], len(words))
        self.spans = {int(w): slice(a, b) for w, a, b in zip(found, starts, ends)}
        self.long = {w: List(self.places[s], self.gains[s], self.ranges) for w, s in self.spans.items()
                     if s.stop - s.start > SHORT * len(ids)}

    def search(self, query: dict[int, int], best: Best) -> None:
        """Add this shard's documents for a query: its words, and how often it has each."""
        sums = np.zeros(len(self.ids), np.int64)
        for word, times in query.items():
            if word in self.spans and word not in self.long:
                span = self.spans[word]
                sums[self.places[span]] += times * self.gains[span]
        summed = np.flatnonzero(sums)
        lists = [(List(summed, sums[summed], self.ranges), 1)]
        lists += [(self.long[word], times) for word, times in query.items() if word in self.long]
        bounds = np.array([times * each.bounds for each, times in lists])
        for part in np.flatnonzero(bounds.sum(0) >= best.needed):
            self._search_range(part, lists, bounds[:, part], best)

    def _search_range(self, part: int, lists: list[tuple[List, int]], bounds: np.ndarray, best: Best) -> None:
        order = np.argsort(-bounds)
        rest = bounds.sum() - np.cumsum(bounds[order])  # what the lists after each one can add at most
        scores = np.zeros(RANGE, np.int64)
        # Documents that only the last lists hold cannot reach the needed score, so the first ones name all candidates.
        naming = int(np.argmax(rest < best.needed)) + 1
        for i in order[:naming]:
            places, gains = lists[i][0].within(part)
            scores[places - part * RANGE] += lists[i][1] * gains
        near = np.flatnonzero(scores)
        for i, after in zip(order[naming:], rest[naming - 1:]):
            near = near[scores[near] + after >= best.needed]
            places, gains = lists[i][0].within(part)
            if not len(near) or not len(places):
                break  # lists come by falling bounds, so the others are empty too
            at = np.minimum(np.searchsorted(places, near + part * RANGE), len(places) - 1)
            scores[near] += np.where(places[at] == near + part * RANGE, lists[i][1] * gains[at], 0)
        near = near[scores[near] >= best.needed]
        if len(near):
            best.add(scores[near], self.ids[part * RANGE + near])


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of all terms, and the numbers of query ``words`` with the ``times`` each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, times, ends = [], [], [], [0]
            for text in batch.column(1):
                found = terms(text.as_py())
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                words.extend(held)
                times.extend(held.values())
                ends.append(len(words))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (words, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "words", "times"])

    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(count, "doc_id long, n long, words array<int>, times array<int>"))


def search_block(docs: DataFrame, items: list[tuple[int | None, bytes | None]], k: int) -> DataFrame:
    """The ``k`` best documents of each item in every partition: its number ``item``, ``item_id``, ``doc_id``, ``score``."""
    numbers: dict[bytes, int] = {}
    queries = [Counter(numbers.setdefault(t, len(numbers)) for t in terms(text)) for _, text in items]
    counted = materialize(count_terms(docs, numbers).where("n > 0"))
    many, total = counted.agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held[r["word"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * many + 2) / (2 * int(df) + 1))) for df in held], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            words, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            places = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            length = 75 + 25 * n * many // total
            gains = weights[words] * (1_000_000_000 * times // (1000 * times + 12 * length[places]))
            shard = Shard(ids, places, words, gains)
            for query, found in zip(queries, best):
                shard.search(query, found)
        rows = [(i, items[i][0], int(d), int(s)) for i, found in enumerate(best) for d, s in zip(found.ids, found.scores)]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that fit each item's ``text`` best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A word counts more the fewer documents hold it, and less with each
    repetition and in longer documents. Scores are whole numbers; ties go to
    the smaller ``doc_id``, and only scores above 0 count. Null and empty texts
    find nothing and are not found. Repeated rows of ``docs`` are documents of
    their own; repeated rows of ``items`` count once, and an ``item_id`` with
    several texts has a ranking for each. Empty tables give an empty result,
    and other columns play no part.

    Items are answered in blocks that fit the driver and every task; each block
    is one pass over the documents.
    """
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ranked = (search_block(docs, [(r["item_id"], r["text"]) for r in rows], k)
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                  .select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.unionByName(ranked)
    return found
