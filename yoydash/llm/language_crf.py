"""Tell the language of every word with a linear-chain conditional random field.

A word's features are its character n-grams, those at its edges serving as
affixes, and the languages whose lexicon lists it. Learned transitions say how
readily text switches language. Forward-backward gives each word's probability
of each language given the whole text, so code-switched text is labelled word
by word, and a document by the sum over its words.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of word characters without digits; those without a letter are skipped.
WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

#: Hash slots of n-grams; the slots after them stand for the lexicons.
SLOTS = 1 << 17
LONGEST = 4
STARTS, ENDS = 2, 3  # control characters that mark a word's edges

#: Words after which messages are passed on between parts of a text.
PART = 64
#: Words decoded at a time, unless one text has more, and words whose scores a worker keeps.
DECODED, KEPT = 200_000, 200_000


def letter_words(text: str | None) -> list[str]:
    return [w for w in WORDS.findall((text or "").lower()) if w.isalpha() or any(c.isalpha() for c in w)]


def ngram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all n-grams of up to LONGEST characters, and the index of each one's word."""
    joined = "".join(f"{chr(STARTS)}{w}{chr(ENDS)}" for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.cumsum(codes == STARTS) - 1
    slots, owners = [], []
    key = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        key = key[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(n)
        inside = word[:len(key)] == word[n - 1:]
        slots.append(((key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40))[inside] % np.uint64(SLOTS))
        owners.append(word[:len(key)][inside])
    return np.concatenate(slots).astype(np.int64), np.concatenate(owners)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclasses.dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slot by language
    transitions: np.ndarray  # log weight of going from row to column
    lexicon: dict[str, int]  # word to the language that uses it most

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        slots, owners = ngram_slots(words)
        listed = [(i, SLOTS + self.lexicon[w]) for i, w in enumerate(words) if w in self.lexicon]
        at, slot = np.array(listed, np.int64).reshape(-1, 2).T
        return np.concatenate([slots, slot]), np.concatenate([owners, at])

    def word_scores(self, words: list[str]) -> np.ndarray:
        slots, owners = self.features(words)
        return np.stack([np.bincount(owners, self.weights[slots, k], len(words)) for k in range(len(self.languages))], 1)

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """The words of a text, each with its most likely language."""
        words = letter_words(text)
        if not words:
            return []
        chances = self.chances(self.word_scores(words), np.array([len(words)]))
        return [(w, self.languages[k]) for w, k in zip(words, chances.argmax(1))]

    def chances(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each language for each word of several texts, laid end to end.

        Texts are cut into parts of PART words that are worked on side by side.
        The product of a part's transitions carries messages across it, so the
        result is that of the whole text.
        """
        count = -(-lengths // PART)
        text = np.repeat(np.arange(len(lengths)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        starts = np.repeat(np.cumsum(lengths) - lengths, count) + nth * PART
        sizes = np.minimum(PART, np.repeat(lengths, count) - nth * PART)
        index = np.minimum(starts[:, None] + np.arange(PART), len(scores) - 1)
        real = np.arange(PART) < sizes[:, None]
        local = np.exp(scores - scores.max(1, keepdims=True))[index]
        step = np.exp(self.transitions - self.transitions.max())
        labels = len(step)

        through = np.broadcast_to(np.eye(labels), (len(text), labels, labels))
        for t in range(PART):
            moved = through @ step * local[:, t, None, :]
            through = np.where(real[:, t, None, None], moved / moved.max((1, 2), keepdims=True), through)

        # Messages that enter each part from the left and from the right.
        left = np.full((len(text), labels), 1 / labels)
        right = np.ones((len(text), labels))
        for n in range(1, int(count.max(initial=0))):
            at = np.flatnonzero(nth == n)
            message = np.einsum("pi,pij->pj", left[at - 1], through[at - 1])
            left[at] = message / message.sum(1, keepdims=True)
        back = np.repeat(count, count) - 1 - nth
        for n in range(1, int(count.max(initial=0))):
            at = np.flatnonzero(back == n)
            message = np.einsum("pij,pj->pi", through[at + 1], right[at + 1])
            right[at] = message / message.sum(1, keepdims=True)

        forward = np.empty(local.shape)
        for t in range(PART):
            moved = left @ step * local[:, t]
            left = np.where(real[:, t, None], moved / moved.sum(1, keepdims=True), left)
            forward[:, t] = left
        for t in reversed(range(PART)):
            both = forward[:, t] * right
            forward[:, t] = both / both.sum(1, keepdims=True)
            moved = (local[:, t] * right) @ step.T
            right = np.where(real[:, t, None], moved / moved.sum(1, keepdims=True), right)
        return forward[real]


def code_switched(texts: dict[str, list[list[str]]], sequences: int, length: int, rng: np.random.Generator):
    """Training sequences of ``length`` words: spans of 4 to ``length`` words, each from a text of some language."""
    languages = sorted(texts)
    words, labels = [], []
    while len(words) < sequences * length:
        room = length - len(words) % length
        k = int(rng.integers(len(languages)))
        source = texts[languages[k]][int(rng.integers(len(texts[languages[k]])))]
        at = int(rng.integers(max(1, len(source) - 4)))
        span = source[at:at + min(room, int(rng.integers(4, length + 1)))]
        words += span
        labels += [k] * len(span)
    return words, np.array(labels).reshape(sequences, length)


def fit(texts: dict[str, list[list[str]]], sequences: int = 1500, length: int = 32, rounds: int = 40,
        seed: int = 5) -> LanguageModel:
    """Fit the field to sequences that switch language, by gradient ascent on their likelihood."""
    rng = np.random.default_rng(seed)
    languages = sorted(texts)
    labels = len(languages)
    uses = {lang: Counter(w for t in texts[lang] for w in t) for lang in languages}
    frequent = {w for c in uses.values() for w, n in c.items() if n >= 5}
    lexicon = {w: max(range(labels), key=lambda k: uses[languages[k]][w] / (1 + uses[languages[k]].total())) for w in frequent}
    model = LanguageModel(languages, np.zeros((SLOTS + labels, labels)), np.zeros((labels, labels)), lexicon)
    words, truth = code_switched(texts, sequences, length, rng)
    slots, owners = model.features(words)
    used, slots = np.unique(slots, return_inverse=True)

    wanted = np.eye(labels)[truth]
    moves = np.einsum("sti,stj->ij", wanted[:, :-1], wanted[:, 1:])
    weights = np.zeros((len(used), labels))
    parameters = [weights, model.transitions]
    memory = [np.full(p.shape, 1e-8) for p in parameters]
    for _ in range(rounds):
        scores = np.stack([np.bincount(owners, weights[slots, k], len(words)) for k in range(labels)], 1).reshape(truth.shape + (labels,))
        step = model.transitions
        forward, backward = np.empty(scores.shape), np.zeros(scores.shape)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = scores[:, t] + _logsum(forward[:, t - 1, :, None] + step, 1)
            u = length - 1 - t
            backward[:, u] = _logsum(step + (scores[:, u + 1] + backward[:, u + 1])[:, None, :], 2)
        total = _logsum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None])
        pairs = np.exp(forward[:, :-1, :, None] + step + (scores + backward)[:, 1:, None, :] - total[:, None, None, None])
        wrong = (wanted - chance).reshape(-1, labels)
        gradients = [np.stack([np.bincount(slots, wrong[owners, k], len(used)) for k in range(labels)], 1) - 0.1 * weights,
                     moves - pairs.sum((0, 1)) - 0.1 * step]
        for p, m, g in zip(parameters, memory, gradients):
            m += g * g
            p += 0.3 * g / np.sqrt(m)
    model.weights[used] = weights
    return model


def train_languages(docs: DataFrame, learn: Column, per_language: int = 400, excerpt: int = 2000) -> LanguageModel | None:
    """Fit a model to at most ``per_language`` excerpts of ``excerpt`` characters for each value of ``lang``.

    ``learn`` says which rows may be used; those without ``lang`` or letters
    never are. The excerpts are drawn by a hash of ``doc_id``, and each begins
    at a point of its text that the hash picks. Null if nothing can be learned.
    """
    draw = F.xxhash64("doc_id")
    at = F.pmod(draw, F.greatest(F.length("text") - excerpt, F.lit(1))).cast("int") + 1
    usable = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = usable.groupBy(F.col("lang").alias("counted")).agg(F.count("*").alias("size"))
    # The lowest draws win. Only those below a cut that about four times as many pass are ranked,
    # so the task that ranks a language stays small however common the language is.
    ranked = (usable.select("lang", "doc_id", F.substr("text", at, F.lit(excerpt)).alias("excerpt"), draw.alias("draw"))
              .join(F.broadcast(sizes), F.col("lang") == F.col("counted"))  # one row a language, as in the model
              .where((F.col("draw") / 2.0 ** 64 + 0.5) * F.col("size") < 4 * per_language)
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id")))
              .where(F.col("n") <= per_language))
    texts: dict[str, list[list[str]]] = {}
    for r in ranked.select("lang", "excerpt").orderBy("lang", "draw", "doc_id").toLocalIterator():
        if words := letter_words(r["excerpt"]):
            texts.setdefault(r["lang"], []).append(words)
    return fit(texts) if texts else None


class Decoder:
    """Applies a model to batches of texts, remembering the scores of words seen before."""

    def __init__(self, model: LanguageModel | None):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages) if model else 0))

    def _decode(self, texts: list[list[str]]) -> np.ndarray:
        if len(self.known) > KEPT:
            self.known.clear()
            self.scores = self.scores[:0]
        new = list({w for words in texts for w in words if w not in self.known})
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        lengths = np.array([len(words) for words in texts])
        index = np.fromiter((self.known[w] for words in texts for w in words), np.int64, lengths.sum())
        chances = self.model.chances(self.scores[index], lengths)
        return np.add.reduceat(chances, np.cumsum(lengths) - lengths) / lengths[:, None]

    def shares(self, texts: pa.Array) -> list[np.ndarray | None]:
        """Each text's mean probability of every language; None for texts without letters."""
        found: list[np.ndarray | None] = [None] * len(texts)
        if self.model is None:
            return found
        waiting: dict[int, list[str]] = {}
        held = 0
        for i, text in enumerate(texts):
            if words := letter_words(text.as_py()):
                waiting[i] = words
                held += len(words)
            if waiting and (held > DECODED or i == len(texts) - 1):
                for at, row in zip(waiting, self._decode(list(waiting.values()))):
                    found[at] = row
                waiting, held = {}, 0
        return found


PREDICTED = "doc_id long, lang_pred string, score double, shares map<string,double>"


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, its ``score`` and all ``shares``: each language's mean probability over the words.

    Reads whole texts and nothing else. A text that is null or has no letter is
    ``und`` with score 0, as is everything without a model. Ties go to the
    language first in order. Every row gets a result, repeated ones too; no rows
    give no rows.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            found = decoder.shares(batch.column(1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([UNKNOWN if row is None else model.languages[row.argmax()] for row in found], pa.string()),
                pa.array([0.0 if row is None else min(1.0, float(row.max())) for row in found], pa.float64()),
                pa.array([[] if row is None else list(zip(model.languages, row.tolist())) for row in found],
                         pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "shares"])

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTED)


def keep_identified(docs: DataFrame, model: LanguageModel | None, min_share: float = 0.4) -> DataFrame:
    """The rows of ``docs`` in which some language has at least ``min_share`` of the text; texts without letters go.

    Rows and columns are unchanged, and read once without a shuffle.
    """
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            yield batch.filter(pa.array([row is not None and bool(row.max() >= min_share)
                                         for row in decoder.shares(batch.column(text))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
