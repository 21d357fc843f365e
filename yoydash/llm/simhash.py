"""Find near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most three of 64 bits agree in at least two
of five blocks of bits. Every distinct fingerprint therefore goes to one shard
for each pair of blocks, and each shard is searched with a BK-tree: children
hang on edges labelled with their Hamming distance to the parent, and a search
follows only the edges within the radius of the query's own distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.llm.components import connected_components
from yoydash.llm.text import byte_words
from yoydash.sources.sinks import materialize

SEED = 42

#: Hashes whose bits are counted at a time.
COUNTED = 1 << 16

#: First bit and width of the blocks; two fingerprints within RADIUS bits share at least two.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
RADIUS = len(BLOCKS) - 2


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """A bit is set if it is set in more than half of the hashes of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = byte_words(text)
    if not words:
        return 0
    hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                          for i in range(max(1, len(words) - shingle + 1))), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
               for i in range(0, len(hashes), COUNTED))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(hashed, "doc_id long, bits long")


class BKTree:
    """A BK-tree over distinct 64-bit numbers, built and searched for many of them at once."""

    def __init__(self, bits: np.ndarray, members: np.ndarray):
        self.root = members[0]
        rest = members[1:]
        away = np.bitwise_count(bits[rest] ^ bits[self.root])
        order = np.argsort(away, kind="stable")
        edges, starts = np.unique(away[order], return_index=True)
        self.children = [(int(e), part) for e, part in zip(edges, np.split(rest[order], starts[1:]))]

    @staticmethod
    def components(bits: np.ndarray, radius: int) -> np.ndarray:
        """For each number the index of the first one it is linked to over steps of at most ``radius`` bits."""
        group = np.arange(len(bits))
        todo = [(group.copy(), group.copy())]
        while todo:
            members, queries = todo.pop()
            node = BKTree(bits, members)
            away = np.bitwise_count(bits[queries] ^ bits[node.root]).astype(np.int64)
            joined = np.unique(group[queries[away <= radius]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
            for edge, part in node.children:
                near = queries[np.abs(away - edge) <= radius]
                if len(near) > 1 or len(near) and near[0] not in part:
                    todo.append((part, near))
        return group


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``-``b`` between the ``node`` ids of near fingerprints; enough to connect each cluster, not all pairs.

    ``distinct`` has one row per fingerprint, so copies never meet here.
    """
    def block(i: int):
        first, width = BLOCKS[i]
        return F.shiftrightunsigned("bits", first).bitwiseAND((1 << width) - 1)

    shards = F.array(*[F.struct(F.lit(n).alias("blocks"), (block(i) * (1 << 13) + block(j)).alias("value"))
                       for n, (i, j) in enumerate(itertools.combinations(range(len(BLOCKS)), 2))])
    grouped = (distinct.select("node", "bits", F.explode(shards).alias("shard"))
               .groupBy("shard").agg(F.collect_list("node").alias("nodes"), F.collect_list("bits").alias("bits"))
               .where(F.size("nodes") > 1).select("nodes", "bits"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[np.ndarray] = []
            for nodes, bits in zip(batch.column(0), batch.column(1)):
                nodes = nodes.values.to_numpy()
                group = BKTree.components(bits.values.to_numpy().view(np.uint64), RADIUS)
                linked = group != np.arange(len(group))
                found.append(np.stack([nodes[linked], nodes[group[linked]]]))
            a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return grouped.mapInArrow(searched, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most three bits;
    a component is named after the smallest ``doc_id`` that links lead to.
    Texts without words, null ones included, have fingerprint zero and are
    linked like any other. Texts shorter than a shingle hash as a whole. Rows
    that repeat a ``doc_id`` each get a row. An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle))
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(distinct))
    named = (distinct.join(groups, F.col("node") == F.col("member"), "left")
             .select(F.col("bits").alias("known"), F.coalesce("component", "node").alias("component_id")))
    return (marked.join(named, F.col("bits") == F.col("known"))
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each component; rows that share an id stay or go together."""
    kept = near_duplicates(docs, shingle).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(kept, F.col("row.doc_id") == F.col("kept_id"), "left_semi").select("row.*")
