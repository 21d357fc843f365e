"""Corpus operators against plain versions of the same result, on small made-up rows."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yoydash.llm.chat_format import ChatTemplate, format_conversations, formatted_digests
from yoydash.llm.knn_join import top_inner_products
from yoydash.llm.language_crf import fit, keep_identified, predict_languages, train_languages
from yoydash.llm.language_model import score_texts
from yoydash.llm.line_dedup import remove_repeated_lines
from yoydash.llm.mixing import mix_sources, take_copies
from yoydash.llm.packing import ChunkEncoder, cut_pieces, fill_sequences, pack_documents
from yoydash.llm.paragraph_sketch import compare_versions
from yoydash.llm.simhash import fingerprint, keep_one_of_each, near_duplicates
from yoydash.llm.url_filter import UrlRule, judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, covered string, copies int, bits string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PASSAGE = "The river rose in the night. By morning the lower road was gone. Nobody had heard it go. "


def frame(spark, texts, sources=None):
    """Documents with columns named like those that operators use inside."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), "x", 9, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t", "word", "word", "Word WORD word", PASSAGE * 3, "long " * 30_000, "été \U0001f600 no letters 123", "7 8 9"]


def test_language_model_matches_counts_and_prefers_seen_contexts(spark):
    texts = ["a b c a b c", "a b c", "A b\tc d", None, "x y", "a b c"]
    got = {r["doc_id"]: r for r in score_texts(frame(spark, texts), F.col("doc_id") < 4).collect()}
    counts = Counter(w for t in texts[:4] for w in [*(t or "").lower().split(), 0])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), 0]
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
    assert got[5]["score"] > got[5]["base_score"]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_chances_add_up(spark, order):
    known = ["a b a", "b a c", "a b"]
    vocabulary = ["a", "b", "c", "unseen"]
    # All one-word texts, and all longer ones through the chance of going on after each first word.
    texts = known + [""] + vocabulary + [f"{v} {w}" for v in vocabulary for w in vocabulary]
    scores = [10 ** r["score"] for r in score_texts(frame(spark, texts), F.col("doc_id") < 3, order).orderBy("doc_id").collect()][3:]
    assert 0 < scores[0] + sum(scores[1:5]) < 1 and sum(scores) < 1


def test_url_rules_and_templates(spark):
    urls = ["http://A.example.net/en/1?x", "https://example.net/fr/1", "ftp://b.c.example.com/de/x#y", "http://x.org", "no scheme", None, "http://x.org/fr/2"]
    rules = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"), UrlRule("org", "/fr/", "allow"), UrlRule("example.com", "/de/", "block")]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/fr/1", "net/", "block"),
                   2: ("b.c.example.com", "/de/x", "example.com/de/", "block"), 3: ("x.org", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.org", "/fr/2", "org/fr/", "allow")}
    # Labels of some pages carry over to others of their template, and to no other branch.
    site = [(i, f"http://h.io/{part}/{i}", True if part == "spam" and i % 2 else False if i % 2 else None)
            for i, part in enumerate(["spam", "spam", "news", "news"] * 30)]
    judged = judge_urls(spark.createDataFrame(site, "page_id long, url string, bad boolean"), [], F.col("bad")).collect()
    assert all((r["verdict"] == "block") == r["path"].startswith("/spam") for r in judged)


def test_languages_word_by_word_and_whole(spark):
    english = "the cat and the dog went to the old house with their friends this morning".split()
    german = "der hund und die katze gingen heute morgen mit ihren freunden nicht in das haus".split()
    rng = np.random.default_rng(1)
    texts = {lang: [[str(w) for w in rng.permutation(words)] for _ in range(30)] for lang, words in (("en", english), ("de", german))}
    model = fit(texts, sequences=200, rounds=30)
    mixed = model.label_words(" ".join(english[:8] + german[:8] + english[8:]))
    assert np.mean([lang == ("de" if w in german and w not in english else "en") for w, lang in mixed]) > 0.9
    # Cutting a text into parts changes nothing: against the plain forward-backward recursion.
    scores = model.word_scores((english + german) * 12)
    step, alpha, beta = np.exp(model.transitions), [], [np.ones(2)]
    for row in np.exp(scores - scores.max(1, keepdims=True)):
        new = (alpha[-1] @ step if alpha else np.full(2, 0.5) @ step) * row
        alpha.append(new / new.sum())
    for row in np.exp(scores - scores.max(1, keepdims=True))[:0:-1]:
        new = step @ (row * beta[0])
        beta.insert(0, new / new.sum())
    want = np.array(alpha) * np.array(beta)
    assert np.allclose(model.chances(scores, np.array([len(scores)])), want / want.sum(1, keepdims=True))
    docs = frame(spark, ["der hund und die katze", "7 8", None, "", "the old house"])
    got = {r["doc_id"]: r["lang_pred"] for r in predict_languages(docs, model).collect()}
    assert got == {0: "de", 1: "und", 2: "und", 3: "und", 4: "en"}
    assert [r["doc_id"] for r in keep_identified(docs, model).orderBy("doc_id").collect()] == [0, 4]
    assert train_languages(docs, F.lit(False)) is None


def test_sketches_recover_the_paragraphs_that_differ(spark):
    lines = [f"line {i} of the first text\n" for i in range(300)]
    rows = [(1, "".join(lines), "".join(lines[:200] + ["new\n"] + lines[200:])), (2, "a\n", "b\n"), (3, None, ""), (4, "same", "same"), (4, "same", "same")]
    rows += [(10 + i, "\n".join(f"{i} {j}" for j in range(i)), "\n".join(f"{i} {j}" for j in range(3, i))) for i in range(200)]
    got = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, other string"), "text", ["other"], []).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(rows) and len(by_id[1]["changed_other"]) == 1 and by_id[1]["near_other"] == pytest.approx(600 / 601)
    assert by_id[2]["near_other"] == 0 and by_id[3]["near_other"] == by_id[4]["near_other"] == 1
    for doc_id, a, b in rows[5:]:
        a, b = (set(t.splitlines(keepends=True)) for t in (a, b))
        assert by_id[doc_id]["near_other"] == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)


def test_near_duplicates_against_all_pairs(spark):
    from xxhash import xxh64_intdigest

    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    texts = list(ODD)
    for _ in range(12):
        text = [str(w) for w in rng.choice(words, 150)]
        for _ in range(6):
            texts.append(" ".join(text))
            text[int(rng.integers(150))] = "changed"
    marks = [fingerprint(t.encode() if t is not None else None) for t in texts]
    assert marks[:3] == [0, 0, 0] and marks[3] == xxh64_intdigest(b"word", 42)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 3) for i in range(len(texts))]
    docs = frame(spark, texts)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(group))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_chat_output_reads_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", r"\</turn> <turn>\\"), (1, 1, "assistant", "ok <says>"), (2, 0, "assistant", None), (2, None, None, "x"), (3, 5, "user", "\n")]
    template = ChatTemplate()
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in formatted.collect()}
    read = {i: template.read_back("".join(s["text"] for s in r["segments"])) for i, r in got.items()}
    assert read == {1: [(turns[0][2], turns[0][3]), ("assistant", "ok <says>")], 2: [("", "x"), ("assistant", "")], 3: [("user", "\n")]}
    assert {i: r["misplaced_turn"] for i, r in got.items()} == {1: None, 2: 0, 3: None}
    assert {r["conv_id"]: r["loss_chars"] for r in formatted_digests(formatted).collect()} == {1: 9, 2: 0, 3: 0}


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    rows = pack_documents(frame(spark, ODD), TOKENIZER, capacity=64).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = [r for r in rows if r["doc_id"] == i]
        assert [r["start"] for r in own] == list(np.cumsum([0] + [r["length"] for r in own])[:-1]) and sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)
        assert all(r["length"] == 64 for r in own[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert cut_pieces(frame(spark, []), TOKENIZER).count() == pack_documents(frame(spark, []), TOKENIZER).count() == 0


def test_words_are_kept_once_whatever_marks_follow():
    encoder = ChunkEncoder(TOKENIZER)
    text = "A word word. word, (word) word?! word### word's word'. word"
    assert encoder.ids(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert {c for c in encoder if c.startswith(" word")} == {" word", " word's", " word'."}


def test_sequences_hold_every_piece_once():
    rng = np.random.default_rng(2)
    for _ in range(200):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 12), rng.integers(1, 9, 12))}
        filled, held = fill_sequences(counts, 100), Counter()
        for gap, many, pieces in filled:
            assert many > 0 and gap == 100 - sum(n * c for n, c in pieces.items()) >= 0
            held.update({n: c * many for n, c in pieces.items()})
        assert held == counts


def test_later_copies_of_a_passage_go(spark):
    texts = ["First words here. " + PASSAGE, "Other words come first. " + PASSAGE + "And an end.", PASSAGE, "Yes. No. So.", "Yes. No. So.", None, ""]
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("Other words come first. And an end.", 3), 2: ("", 3),
                   3: (texts[3], 0), 4: (texts[4], 0), 5: (None, 0), 6: ("", 0)}


def test_passages_of_very_short_or_long_lines_go(spark):
    shout = "".join(f"WORD{i}!! " for i in range(20))
    clauses = ", ".join(f"part {i} of one long sentence" for i in range(6)) + ", "
    texts = [shout, shout, "It began with " + clauses + "then it ended.", "Nobody knows of " + clauses + "or so they say."]
    got = [r["text"] for r in remove_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [shout, "", texts[2], "Nobody knows of part 0 of one long sentence, or so they say."]


def test_passages_go_whatever_stands_around_them(spark):
    sentences = "".join(f"{who} walked all the way along the river to the old mill and came back before it was dark. " for who in ("Anna", "Boris", "Clara"))
    days = "".join(f"2020-01-{day}\n" for day in range(10, 31))
    texts = [sentences.strip(), "Note.\n" + sentences + "So it was. More.", days, "2019-12-31\n" + days, "\n\n" + sentences + "So it was.\nLess."]
    got = [r["text"] for r in remove_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "Note.\nSo it was. More.", days, "2019-12-31\n", "\n\nLess."]


def test_shared_phrases_stay(spark):
    phrase = "On the other hand, as I said before, for that reason, "
    chinese = "河水在夜里涨了起来\n到了早晨下面的路不见了\n没有人听见它是怎么走的\n大家都很吃惊\n"
    texts = [phrase + "we left early.", "They came home. " + phrase + "they stayed there.", "So be it. " + phrase, chinese, "第二天\n" + chinese]
    got = [r["text"] for r in remove_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == texts[:4] + ["第二天\n"]


def test_repeated_lines_against_a_plain_window_search(spark):
    rng = np.random.default_rng(8)
    known = [" ".join(f"w{n}" for n in rng.integers(0, 40, words)) + ". " for words in rng.integers(1, 12, 60)]
    docs = []
    for _ in range(80):
        parts = [known[start:start + length] for start, length in zip(rng.integers(0, 60, 3), rng.integers(0, 9, 3))]
        docs.append([line for part in parts for line in part])
    words = [[line.count(" ") for line in lines] for lines in docs]

    def needed(doc, at):
        left = words[doc][at:]
        fewest = min(3, len(docs[doc]))
        return next((n for n in range(fewest, len(left) + 1) if sum(left[:n]) >= 15), None)

    seen, covered = set(), set()
    for doc, lines in enumerate(docs):
        for at in range(len(lines)):
            if size := needed(doc, at):
                # Longer windows, up to where the next one ends, cover a passage's last lines.
                last = needed(doc, at + 1) if at + 1 < len(lines) else None
                for n in range(size, max(size, last or len(lines) - at) + 1):
                    window = tuple(lines[at:at + n])
                    covered |= {(doc, i) for i in range(at, at + n)} if window in seen else set()
                    seen.add(window)
    want = ["".join(line for i, line in enumerate(lines) if (doc, i) not in covered) for doc, lines in enumerate(docs)]
    got = [r["text"] for r in remove_repeated_lines(frame(spark, ["".join(lines) for lines in docs])).orderBy("doc_id").collect()]
    assert len(covered) > 50 and got == want


def test_vector_search_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(rng.normal(size=(400, 8)).round(1))]
    rows += [(1000 + i, rows[7][1], 0) for i in range(40)] + [(2000, None, 0), (2001, [1.0, None] + [0.0] * 6, 0), (2002, [math.inf] * 8, 0)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int"), F.col("vec_id") % 20 == 0)
    use = rows[:440]
    v, ids, want = np.floor(256 * np.array([r[1] for r in use])).astype(int), np.array([r[0] for r in use]), []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = v @ v[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(ids[q], n, ids[j], scores[j]) for n, j in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(6)
    texts = ["w " * int(n) for n in rng.integers(1, 60, 600)] + [None, ""]
    sources = [["a", "b", "c", None][i % 4] if i % 40 else "rare" for i in range(602)]
    docs = frame(spark, texts, sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == 602 and sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    for name in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60 and own[0]["target"] <= 3 * own[0]["source_size"]
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    copies = take_copies(docs, mix_sources(docs))
    assert copies.columns == docs.columns and copies.count() == sum(r["copies"] for r in rows)


def test_empty_tables(spark):
    docs = frame(spark, [])
    for result in (score_texts(docs, F.lit(True)), predict_languages(docs, None), near_duplicates(docs), remove_repeated_lines(docs), mix_sources(docs),
                   compare_versions(docs, "text", ["lang"], []), judge_urls(spark.createDataFrame([], "page_id long, url string"), []),
                   format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
                   top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
