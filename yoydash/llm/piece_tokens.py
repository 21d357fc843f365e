"""Encode texts with the pieces of a SentencePiece BPE vocabulary, and decode them.

Every prefix of a text has one encoding, and that encoding has one last piece.
A table holds it for each prefix. An automaton finds the pieces that end at a
place; the last piece is the one that also fits behind the last piece of the
prefix before it, which means that merging the two together leaves them as they
are. Walking the table back from the end gives the ids of the whole text.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The mark that a vocabulary writes for a space.
SPACE = "▁"

#: Words with the spaces before them, and what stands between words.
WORDS = re.compile(f"{SPACE}*[A-Za-zÀ-ɏ]+|{SPACE}*[^{SPACE}A-Za-zÀ-ɏ]+|{SPACE}+")

#: Most words and most pairs of pieces that a worker remembers.
REMEMBERED = 400_000

#: The order of pairs that do not merge.
NEVER = float("inf")

# Bytes that form no character count one by one.
codecs.register_error("each_byte", lambda e: ("\N{REPLACEMENT CHARACTER}" * (e.end - e.start), e.end))


def load_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class PieceEncoder(dict):
    """Ids of words as bytes of 32-bit numbers; a dictionary of the words seen before."""

    def __init__(self, path: str):
        import ahocorasick

        super().__init__()
        model = load_model(path)
        pieces = [(model.id_to_piece(i), i) for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.order = {piece: -model.get_score(i) for piece, i in pieces}
        self.first_byte = model.piece_to_id("<0x00>")
        self.halves = {piece: halves for piece, _ in pieces if (halves := self.last_merge(piece))}
        self.ids = {piece: i for piece, i in pieces if piece in self.halves}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # A text may only be cut where no piece joins the two sides.
        self.cut = WORDS.findall if all(len(WORDS.findall(p)) == 1 for p in self.ids) else lambda text: [text]

    def last_merge(self, piece: str) -> list[str] | None:
        """The two parts that merge into ``piece`` last (the best pair first, the leftmost among equals); null if it never forms."""
        parts = list(piece)
        while len(parts) > 2:
            orders = [self.order.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(orders)
            if best == NEVER:
                return None
            at = orders.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbours apart.

        Going back in time, the later of the two is taken apart again and again.
        Had joining what then met been due before that merge, they would be one.
        """
        due, first_at_tie = NEVER, False
        while True:
            joined = self.order.get(left + right, NEVER)
            if joined < due or joined == due and first_at_tie:
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and self.order[left] > self.order[right]:
                due, first_at_tie, left = self.order[left], False, self.halves[left][1]
            else:
                due, first_at_tie, right = self.order[right], True, self.halves[right][0]

    def __missing__(self, word: str) -> bytes:
        last, known = [""] * (len(word) + 1), self.fitting.get
        for end, piece in self.automaton.iter(word):
            if not last[end + 1]:
                before = last[end + 1 - len(piece)]
                fits = not before or known((before, piece))
                if fits is None:
                    fits = self.fitting[before, piece] = self.fits(before, piece)
                if fits:
                    last[end + 1] = piece
        ids, at = array("i"), len(word)
        while at:
            piece = last[at]
            if piece:
                ids.append(self.ids[piece])
            else:  # no piece has this character, so its bytes stand for it
                ids.extend(self.first_byte + b for b in reversed(word[at - 1].encode()))
            at -= len(piece) or 1
        ids.reverse()
        self[word] = found = ids.tobytes()
        return found

    def encode(self, text: str) -> bytes:
        for memory in (self, self.fitting):
            if len(memory) > REMEMBERED:
                memory.clear()
        return b"".join(map(self.__getitem__, self.cut(SPACE + text.replace(" ", SPACE)))) if text else b""


class PieceDecoder:
    """Texts of ids: pieces are joined, and the space that begins every text goes."""

    def __init__(self, path: str):
        model = load_model(path)
        self.texts = []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            self.texts.append(b"" if model.is_control(i) else bytes([int(piece[3:-1], 16)]) if model.is_byte(i)
                              else model.decode([i]).encode() if model.is_unknown(i) else piece.replace(SPACE, " ").encode())
        self.spaced = {i for i in range(model.vocab_size()) if model.id_to_piece(i).startswith(SPACE)}

    def decode(self, ids: list[int]) -> str:
        first = next((i for i in ids if self.texts[i]), None)
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each_byte")
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=1)
def encoder_of(path: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def decoder_of(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole ``text``, without ids for its begin or end.

    ``model`` is the path of a BPE vocabulary that leaves texts as they are and
    spells unknown characters in bytes; every executor must have it. Null and
    empty texts have no ids. Repeated rows give repeated results, an empty table
    an empty one, and other columns play no part.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            found = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            starts = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the ``ids`` and the ``text`` they spell; no ids spell an empty text, and so does null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(model)
        for batch in batches:
            texts = [decoder.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
