"""Pack tokenized documents into fixed-length training sequences.

Packing looks only at lengths, and there are no more lengths than a sequence
has tokens. So the packer works on the histogram of lengths: it decides how
many sequences of each make-up there are, and every piece then finds its place
from its rank among the pieces of its length.

Pieces longer than a third of a sequence fit at most twice: they are matched
greedily, the longest with the longest partner that fits. Shorter pieces fill
the gaps, longest first, each into the tightest gap that holds it.
"""

from __future__ import annotations

import bisect
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yoydash.sources.sinks import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"

#: Groups into which the pieces of one length are dealt to be numbered.
SPREAD = 256

#: A text cut here gives the tokenizer the same work piece by piece as whole:
#: no token of a byte-level vocabulary spans the start of a spaced word.
CHUNK = re.compile(r" ?\S+|\s+(?!\S)|\s")

#: Separators that Python takes for white space and the tokenizer does not.
UNLIKE = re.compile("[\x1c-\x1f]")

#: Marks that the tokenizer parts from the letters before them; an apostrophe can begin an ending such as 's.
MARKS = string.punctuation.replace("'", "")

#: Most chunks whose ids a worker keeps, about 200 bytes each.
KEPT_CHUNKS = 800_000


def byte_letters() -> dict[int, str]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    silent = [b for b in range(256) if not chr(b).isprintable() or b == 32]
    return {b: chr(256 + i) for i, b in enumerate(silent)}


class ChunkEncoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers; a dictionary of the chunks seen before."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(MARKS)
        if word.removeprefix(" ").isalpha():
            if word != chunk:  # only the parts are kept: a word recurs with other marks behind it
                return self[word] + self[chunk[len(word):]]
            # Letters are one word to the tokenizer, so its model can read them directly.
            tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            ids = array("I", [t.id for t in tokens]).tobytes()
        else:
            ids = self._whole(chunk)
        self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if UNLIKE.search(text) or any(s in text for s in self.special):
            return self._whole(text)
        if len(self) > KEPT_CHUNKS:
            self.clear()
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> ChunkEncoder:
    """One encoder per worker process, so that later tasks find the chunks of earlier ones."""
    return ChunkEncoder(path)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null text has none of its
    own. Only the first piece of a document that is cut may be short.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = capacity if start or total % capacity == 0 else total % capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, piece = start + length, piece + 1
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, dict[int, int]]]:
    """Sequence make-ups for a histogram of lengths: (gap, sequences, pieces of each length in one of them)."""
    left = {n: c for n, c in counts.items() if c}
    groups: dict[int, list[tuple[int, dict[int, int]]]] = {}
    large = sorted(n for n in left if 3 * n > capacity)

    def add(gap: int, many: int, held: dict[int, int]) -> None:
        if many:
            groups.setdefault(gap, []).append((many, held))

    while large:
        longest = large[-1]
        at = bisect.bisect_right(large, capacity - longest) - 1
        if at < 0:
            add(capacity - longest, left.pop(longest), {longest: 1})
            large.pop()
            continue
        partner = large[at]
        if partner == longest:
            add(capacity - 2 * longest, left[longest] // 2, {longest: 2})
            left[longest] %= 2
            if left[longest]:  # one is over; it may still go with a shorter one
                if at:
                    partner = large[at - 1]
                    add(capacity - longest - partner, 1, {longest: 1, partner: 1})
                    left[partner] -= 1
                    left[longest] = 0
                else:
                    add(capacity - longest, 1, {longest: 1})
                    left[longest] = 0
        else:
            many = min(left[longest], left[partner])
            add(capacity - longest - partner, many, {longest: 1, partner: 1})
            left[longest] -= many
            left[partner] -= many
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        need = left[length]
        while need:
            gap = min((g for g in groups if g >= length), default=None)
            if gap is None:
                many, held = -(-need // (capacity // length)), {}
                gap = capacity
            else:
                many, held = groups[gap].pop()
                if not groups[gap]:
                    del groups[gap]
            each = gap // length
            full = min(many, need // each)
            add(gap - each * length, full, {**held, length: each})
            need -= full * each
            if full < many and need:  # the last pieces share one sequence
                add(gap - need * length, 1, {**held, length: need})
                need, full = 0, full + 1
            if held:
                add(gap, many - full, held)
    return [(gap, many, held) for gap, rows in groups.items() for many, held in rows]


def placements(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs of ranks.

    Rows are (length, first rank, first sequence, pieces per sequence, offset of
    the first one), sorted by length and first rank.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for _, many, held in fill_sequences(counts, capacity):
        offset = 0
        for length, each in held.items():
            rows.append((length, used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + many * each
            offset += length * each
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; sequences have no gap between pieces.

    Repeated rows are packed as often as they occur. The driver holds the
    histogram of lengths, at most ``capacity`` rows.
    """
    pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = placements(counts, capacity)
    shift = 44  # ranks stay below 2 ** 44, lengths below 2 ** 19
    starts = (table[:, 0] << shift) | table[:, 1]

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SPREAD)).cast("int"))
    firsts = (dealt.groupBy("length", "part").count()
              .withColumn("first", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
              .select("length", "part", "first"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("n", F.row_number().over(order) - 1).join(firsts, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("n")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            run = table[np.searchsorted(starts, (length << shift) | rank, "right") - 1] if len(rank) else table[:0]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 2] + nth // run[:, 3]), pa.array(run[:, 4] + nth % run[:, 3] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece.

    Null and empty texts become a sequence's shortest piece, the end id alone.
    A document that occurs several times is packed as often. An empty table
    gives an empty result; columns other than ``doc_id`` and ``text`` play no part.
    """
    return pack_pieces(cut_pieces(docs, tokenizer, end_id, capacity), capacity)
