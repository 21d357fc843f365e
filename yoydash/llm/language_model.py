"""Score texts with an n-gram language model run as a weighted backoff automaton.

States are the contexts seen in training. A state has an arc for every word
seen after it and a failure arc to the context one word shorter; both carry
smoothed log probabilities. A text is read once from left to right, carrying
the state and adding up the weights.

No machine holds the whole model. Texts are scored in blocks. A block asks for
the counts of the n-grams that occur in it, the answers are exact sums over all
training texts, and from them the block builds the part of the automaton that
its texts can reach. Requests are sorted hashes packed by the thousand, so a
question costs a few bytes and an answer less than one.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yoydash.llm.text import byte_words

#: Text bytes of a block, about.
BLOCK_BYTES = 10_000_000
BEGIN, END = 1, 2  # stand for the edges of a text; words hash to other numbers
EVERYONE = -1  # in place of a shard: sums over all of them

ASKED = "shard int, block int, keys binary, counts binary, followers binary"
ANSWERED = ("level int, shard int, block int, counts binary, followers binary, owned binary, "
            "total long, kinds long, once long, twice long")


def pack(values: np.ndarray) -> bytes:
    """Numbers by byte position: the high bytes of small or sorted numbers compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def mixed(key: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    key = (key ^ key >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ key >> np.uint64(29)


@dataclasses.dataclass
class Grams:
    """The distinct n-grams of one length in a block, sorted by hash."""

    keys: np.ndarray
    at: np.ndarray  # for every position, the index of the n-gram that ends there (-1: the text is too short)
    where: np.ndarray  # a position of each


class Ids(dict):
    """Numbers words in the order they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self) + 2
        return n


class Block:
    """The words of a block's texts, end to end, each text between BEGIN and END."""

    def __init__(self, texts: pa.ChunkedArray, learn: np.ndarray, order: int):
        from xxhash import xxh64_intdigest

        ids = Ids()
        numbered = [np.array([0, *[ids[w] for w in byte_words(text.as_py())], 1], np.int32) for text in texts]
        hashes = np.array([BEGIN, END, *[xxh64_intdigest(w) | 4 for w in ids]], np.uint64)
        self.lengths = np.array([len(n) for n in numbered])
        self.words = np.concatenate(numbered)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.words)) - np.repeat(self.starts, self.lengths)
        self.learned = np.repeat(learn, self.lengths)
        self.grams = {n: grams for n, grams in enumerate(self._grams(hashes, order), 1)}

    def _grams(self, hashes: np.ndarray, order: int):
        keys, index = np.unique(mixed(hashes), return_inverse=True)
        at = index.astype(np.int32)[self.words]
        where = np.empty(len(keys), np.int64)
        where[at] = np.arange(len(at))
        yield Grams(keys, at, where)
        key = keys[at]
        for n in range(2, order + 1):
            key = mixed(np.concatenate([key[:1], key[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + hashes[self.words])
            long_enough = np.flatnonzero(self.place >= n - 1)
            keys, index = np.unique(key[long_enough], return_inverse=True)
            at = np.full(len(key), -1, np.int32)
            at[long_enough] = index
            where = np.empty(len(keys), np.int64)
            where[index] = long_enough
            yield Grams(keys, at, where)

    def learned_counts(self, n: int) -> np.ndarray:
        grams = self.grams[n]
        return np.bincount(grams.at[self.learned & (grams.at >= 0)], minlength=len(grams.keys))

    def contexts(self, n: int) -> np.ndarray:
        """For each distinct n-gram the index of the (n-1)-gram it extends."""
        return self.grams[n - 1].at[self.grams[n].where - 1]


def read_answers(answers: pa.Table, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, follower counts and ownership of a block's n-grams, in the order it asked for them."""
    rows = sorted((r for r in answers.select(["level", "shard", "counts", "followers", "owned"]).to_pylist()
                   if r["level"] == level and r["shard"] != EVERYONE), key=lambda r: r["shard"])
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.uint64)
    counts, followers = (join([unpack(r[c]) for r in rows]).astype(np.int64) for c in ("counts", "followers"))
    owned = join([np.unpackbits(np.frombuffer(r["owned"], np.uint8), count=len(r["counts"]) // 8) for r in rows])
    return counts, followers, owned.astype(bool)


def ask(block: Block, block_id: int, level: int, shards: int, longer: pa.Table | None) -> pa.Table:
    """A block's request rows for one n-gram length, one for each shard of the hash range.

    Besides its own counts, a block reports how many distinct words follow each
    context. Each longer n-gram is reported by the one block that owns it.
    """
    keys, counts = block.grams[level].keys, block.learned_counts(level)
    followers = np.zeros(len(keys), np.int64)
    if longer is not None:
        owned = read_answers(longer, level + 1)[2]
        followers = np.bincount(block.contexts(level + 1)[owned], minlength=len(keys))
    cuts = np.searchsorted(keys, (np.arange(1, shards) << 32).astype(np.uint64) * np.uint64((1 << 32) // shards))
    parts = [np.split(a, cuts) for a in (keys, counts, followers)]
    used = [s for s in range(shards) if len(parts[0][s])]
    return pa.table([pa.array(used, pa.int32()), pa.array([block_id] * len(used), pa.int32()),
                     *[pa.array([pack(p[s]) for s in used], pa.binary()) for p in parts]],
                    names=["shard", "block", "keys", "counts", "followers"])


def answer(asked: pa.Table, level: int) -> pa.Table:
    """Sums over all blocks for each n-gram of a shard, sent back to every block that asked for it."""
    asked = asked.sort_by("block")
    keys = [unpack(k.as_py()) for k in asked["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([unpack(c.as_py()) for c in asked["counts"]])
    sums = [np.bincount(index, weights, len(distinct)).astype(np.int64)
            for weights in (own, np.concatenate([unpack(f.as_py()) for f in asked["followers"]]))]
    seen = np.flatnonzero(own)
    owner = np.full(len(distinct), -1)
    owner[index[seen]] = seen
    owned = np.zeros(len(index), bool)
    owned[owner[owner >= 0]] = True
    counts = sums[0]
    facts = [int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum()), int((counts == 2).sum())]
    rows = len(keys)
    return pa.table([
        pa.array([level] * rows, pa.int32()), asked["shard"].combine_chunks(), asked["block"].combine_chunks(),
        *[pa.array([pack(part) for part in np.split(s[index], ends)], pa.binary()) for s in sums],
        pa.array([np.packbits(part).tobytes() for part in np.split(owned, ends)], pa.binary()),
        *[pa.array([fact] + [0] * (rows - 1), pa.int64()) for fact in facts]],
        names=[field.split()[0] for field in ANSWERED.split(", ")])


@dataclasses.dataclass(frozen=True)
class Totals:
    """What scoring needs to know of the whole training text."""

    tokens: int
    kinds: int
    discounts: dict[int, float]

    @staticmethod
    def read(answers: pa.Table, learned: int) -> Totals:
        """From the rows that every block gets besides its answers; BEGIN is counted as a context but is no token."""
        facts = {r["level"]: r for r in answers.to_pylist() if r["shard"] == EVERYONE}
        discounts = {n: min(0.95, max(0.1, r["once"] / max(1, r["once"] + 2 * r["twice"]))) for n, r in facts.items()}
        return Totals(facts[1]["total"] - learned, facts[1]["kinds"] - min(1, learned), discounts)

    def word_chance(self, counts: np.ndarray) -> np.ndarray:
        """Add-one probability of a word; one share is kept for all unknown words."""
        return (counts + 1) / (self.tokens + self.kinds + 1)


def score_block(block: Block, answers: pa.Table, totals: Totals, order: int) -> tuple[np.ndarray, ...]:
    """Words, known words, base score and model score of each text."""
    counts = {n: read_answers(answers, n) for n in range(1, order + 1)}
    chance = totals.word_chance(counts[1][0])
    arcs, failures = {1: np.log10(chance)}, {}
    for n in range(2, order + 1):
        context = block.contexts(n)
        uses, followers = (a[context] for a in counts[n - 1][:2])
        discount = totals.discounts[n]
        left_over = np.where(uses > 0, discount * followers / np.maximum(uses, 1), 1.0)
        shorter = chance[block.grams[n - 1].at[block.grams[n].where]]
        seen = counts[n][0]
        chance = np.maximum(seen - discount, 0) / np.maximum(uses, 1) + left_over * shorter
        arcs[n] = np.where(seen > 0, np.log10(chance), np.nan)
        failures[n] = np.log10(left_over)

    # All texts advance together, one word at a time; the longest come first, so those still reading are a slice.
    turn = np.argsort(-block.lengths, kind="stable")
    starts, lengths = block.starts[turn], block.lengths[turn]
    state = np.ones(len(turn), np.int64)  # words of context held, BEGIN being the first
    scores = np.zeros(len(turn))
    for t in range(1, int(lengths.max(initial=1))):
        reading = int(np.searchsorted(-lengths, -t, "left"))
        position = starts[:reading] + t
        held = np.minimum(state[:reading], order - 1)
        open_, weight = np.ones(reading, bool), np.zeros(reading)
        for n in range(order, 0, -1):
            trying = open_ & (held >= n - 1)
            gram = block.grams[n].at[position]
            arc = np.where(trying, arcs[n][gram], np.nan)
            taken = ~np.isnan(arc)
            weight[taken] += arc[taken]
            state[:reading][taken] = n
            open_ &= ~taken
            if n > 1:
                failed = trying & ~taken
                weight[failed] += failures[n][gram[failed]]
        scores[:reading] += weight
    model = np.empty(len(turn))
    model[turn] = scores

    real = block.place > 0
    texts = np.repeat(np.arange(len(block.lengths)), block.lengths)[real]
    seen = counts[1][0][block.grams[1].at[real]]
    base = np.bincount(texts, np.log10(totals.word_chance(seen)), len(block.lengths))
    return block.lengths - 1, np.bincount(texts, seen > 0, len(block.lengths)).astype(np.int64), base, model


SCORED = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
SCORED_NAMES = [field.split()[0] for field in SCORED.split(", ")]


def score_texts(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that ``learn`` selects.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (add-one word
    frequencies alone) and ``score`` (contexts of up to ``order`` - 1 words,
    absolute discounting, interpolated down to the base).

    Null texts are empty: an end and nothing else. Every row is scored, and
    learned from, as often as it occurs. Without training texts all words are
    equally unknown. An empty table gives an empty result. N-grams are told
    apart by 64-bit hashes.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 64).alias("bytes"), F.count_if("learn").alias("learned")).first()
    blocks = max(1, -(-(size["bytes"] or 0) // BLOCK_BYTES))
    shards = 1 << min(16, (blocks - 1).bit_length())
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")

    def opened(rows: pa.Table) -> Block:
        return Block(rows["text"], rows["learn"].to_numpy(), order)

    # Spark passes the group's key to functions of more arguments, so each level gets functions of its own.
    def asking(level: int, more: bool):
        def first(rows: pa.Table) -> pa.Table:
            return ask(opened(rows), rows["block"][0].as_py(), level, shards, None)

        def next_(rows: pa.Table, found: pa.Table) -> pa.Table:
            return ask(opened(rows), rows["block"][0].as_py(), level, shards, found)

        return next_ if more else first

    def answering(level: int):
        return lambda rows: answer(rows, level)

    answers, longer = None, None
    for level in range(order, 0, -1):
        groups = dealt if longer is None else dealt.cogroup(longer.groupBy("block"))
        # Dealt by block once, for the next round of questions, the scores and the sums alike.
        longer = (groups.applyInArrow(asking(level, longer is not None), ASKED)
                  .groupBy("shard").applyInArrow(answering(level), ANSWERED).repartition("block"))
        answers = longer if answers is None else answers.union(longer)
    facts = ("total", "kinds", "once", "twice")
    sums = answers.groupBy("level").agg(*[F.sum(c).alias(c) for c in facts])
    to_all = sums.select("level", F.lit(EVERYONE).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                         *[F.lit(b"").alias(c) for c in ("counts", "followers", "owned")], *facts)

    def scored(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table([pa.array([], t) for t in (*[pa.int64()] * 4, *[pa.float64()] * 2)], names=SCORED_NAMES)
        totals = Totals.read(found, size["learned"])
        tokens, known, base, model = score_block(opened(rows), found, totals, order)
        return pa.table([rows["doc_id"].combine_chunks(), pa.array(tokens), pa.array(known),
                         pa.array(np.full(len(tokens), totals.tokens)), pa.array(base), pa.array(model)], names=SCORED_NAMES)

    return dealt.cogroup(answers.union(to_all).groupBy("block")).applyInArrow(scored, SCORED)
