"""Lexical search, piece tokens and whitening against plain versions, on small made-up rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from yoydash.llm.lexical_search import rank_documents
from yoydash.llm.piece_tokens import PieceDecoder, PieceEncoder, decode_ids, encode_texts
from yoydash.llm.whitening import Spectrum, whiten

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, words int, item string"
ODD = [None, "", " \n", "...", "word", "word", "Word-WORD word", "long " * 20_000, "été \U0001f600 7", "\x00\x7f"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, items, k):
    """Every score worked out in full."""
    held = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    size = {i: sum(c.values()) for i, c in held.items()}
    many, total, df = len(held), sum(size.values()), Counter(t for c in held.values() for t in c)
    found = []
    for item, text in items:
        scores = {}
        for i, c in held.items():
            m = 75 + 25 * size[i] * many // total
            scores[i] = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                            for t in terms(text) if t in c)
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:k]
        found += [(item, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    return found


def test_search_finds_what_scoring_everything_finds(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    chances = 1 / np.arange(1, 301)
    made = lambda n: " ".join(rng.choice(words, n, p=chances / chances.sum()))
    texts = ODD + [made(int(n)) for n in rng.integers(1, 80, 2500)]
    texts += texts[-40:]
    items = [(i, made(12) + " W0, w0!") for i in range(12)] + [(50, "word"), (51, None), (52, "unheard"), (53, "é été"), (50, "word")]
    docs = list(enumerate(texts))
    got = rank_documents(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(3),
                         spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id long"), 7)
    assert sorted(map(tuple, got.collect())) == sorted(ranking(docs, items[:-1], 7))


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def test_tokens_are_those_of_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(ODD)], DOCS)
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in decode_ids(encode_texts(docs, MODEL), MODEL).collect()}
    assert got == {i: (library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(ODD)}


def test_any_mix_of_characters_is_encoded_right(library):
    encoder, decoder, rng = PieceEncoder(MODEL), PieceDecoder(MODEL), np.random.default_rng(8)
    alphabet = list("      \n\t\r▁.,;:!?-'\"()<>0123456789²etaoinshrdluetaoinshrdluéñßÀ×ДиЖ中文日\U0001f600\x00̀‍")
    texts = ["".join(rng.choice(alphabet, int(n))) for n in rng.integers(1, 40, 8000)]
    texts += [unit * n for n in range(1, 80) for unit in (" ", "a", "=-", "\r", " x", "ab")] + [" " * n + "word" for n in range(80)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text) and decoder.decode(ids) == library.decode(ids)


def test_spectra_follow_row_by_row():
    rng = np.random.default_rng(9)
    for width, rows in ((1, 4), (3, 2), (6, 40), (20, 300)):
        data = np.floor(100 * rng.normal(size=(rows, width)))
        data[rows // 2:, width // 2:] = data[0, width // 2:]  # equal and empty directions
        halves = []
        for part in (data[:rows // 3], data[rows // 3:]):
            halves.append(Spectrum.empty(width))
            for row in part:
                halves[-1].add_row(row)
        found = halves[0]
        found.combine(halves[1])
        scatter = np.cov(data.T, bias=True).reshape(width, width) * rows
        assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-9 * np.trace(scatter))
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(width), atol=1e-10) and np.allclose(found.mean, data.mean(0))


def test_white_vectors(spark):
    rng = np.random.default_rng(10)
    data = rng.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)] + [(300 + i, [float(x) for x in data[3]], 1) for i in range(30)]
    odd = [(400, None, 1), (401, [1.0, None] + [0.0] * 4, 1), (402, [math.nan] * 6, 1)]
    schema = "vec_id long, embedding array<double>, component int"
    got = whiten(spark.createDataFrame(rows + odd, schema), 6).collect()
    x = np.floor(256 * data).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 6 * 230 and {r["n"] for r in got} == {200} and max(r["identity_error"] for r in got) < 1e-9
    for c in range(1, 7):
        own = {r["vec_id"]: r for r in got if r["component"] == c}
        assert own[0]["explained"] == pytest.approx(values[-c] / values.sum(), abs=1e-12) and own[305]["whitened"] == own[3]["whitened"]
        if c == 6:
            assert all(r["whitened"] is None for r in own.values())
            continue
        want = (x - x.mean(0)) @ vectors[:, -c] / values[-c] ** 0.5
        white = np.array([own[i]["whitened"] for i in range(200)])
        assert np.allclose(white, want) or np.allclose(white, -want)
        assert [own[i]["deviation"] for i in range(200)] == [int(((200 * v - x.sum(0)) ** 2).sum()) for v in x]
    alone = whiten(spark.createDataFrame(rows[:1], schema)).collect()
    assert [(r["whitened"], r["deviation"], r["explained"]) for r in alone] == [(None, 0, 0.0)] * 4


def test_empty_tables(spark):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, embedding array<float>")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for result in (rank_documents(docs, items), rank_documents(spark.createDataFrame([(1, "a", 1, "x")], DOCS), items.limit(0)),
                   decode_ids(encode_texts(docs, MODEL), MODEL), whiten(vectors)):
        assert result.count() == 0
