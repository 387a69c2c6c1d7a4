"""Encode texts into the pieces of a SentencePiece vocabulary, and back.

The distinct marked words of many texts are sorted, so that they form a trie,
and walked depth first.  The forward state of each prefix is the piece that
ends there, and a word takes over all states of the prefix it shares with the
word before.

The vocabularies at hand are of the BPE kind.  There the best path is not that
of the largest sum of scores but the one the merges lead to.  It has the same
prefix property: in the merged form of a prefix, only one last piece can follow
the merged form of what stands before it.  Two pieces can stand side by side if
no merge across their border would have come before those that built them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import text_slices

MARK = "▁"
NEVER = float("inf")
#: Words, and pairs of neighbouring pieces, that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000
REMEMBERED_PAIRS = 250_000


def read_vocabulary(model_file: str) -> tuple[list[str], list[float]]:
    """Pieces and scores of a SentencePiece model file, in order of their ids."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    usable = lambda i: not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    return [model.id_to_piece(i) if usable(i) else "" for i in ids], [model.get_score(i) for i in ids]


class Encoder:
    """Pieces of words, with the states of the last word kept for the next one."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        used = set(self.bytes.values())
        self.ids = {p: i for i, p in enumerate(pieces) if p and i not in used}
        self.rank = {p: -scores[i] for p, i in self.ids.items() if len(p) > 1 and p.strip(MARK)}
        self.made: dict[str, tuple[str, str, float] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        # a line feed that is part of no longer piece ends a word
        self.pattern = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if any("\n" in p for p in self.rank)
                                  else f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
        self.word, self.last = "", [""]
        #: Ends of pieces, and whether each is a piece itself that merges lead to.
        self.tails = {p[k:]: False for p in self.rank for k in range(len(p) - 1)} | dict.fromkeys(self.rank, True)
        for piece in sorted(self.rank, key=len):
            self.tails[piece] = self._parts(piece) is not None

    def _parts(self, piece: str) -> tuple[str, str, float] | None:
        """The two pieces merged into this one and when; None if merges never lead to it."""
        if piece not in self.made:
            last = self._walk(piece, [""], piece)
            right = last[-1]
            left = last[len(piece) - len(right)]
            self.made[piece] = ((left, right, max(self.rank[piece], self._time(left), self._time(right)))
                                if len(left) + len(right) == len(piece) else None)
        return self.made[piece]

    def _time(self, piece: str) -> float:
        return self._parts(piece)[2] if len(piece) > 1 else -NEVER

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The pieces that stood at one end of a piece while it was built: (piece, from, until)."""
        out, until = [], NEVER
        while len(piece) > 1:
            parts = self._parts(piece)
            out.append((piece, parts[2], until))
            piece, until = parts[side], parts[2]
        return [*out, (piece, -NEVER, until)]

    def _fit(self, left: str, right: str, without: str = "") -> bool:
        """Whether the two pieces stay apart when their texts are merged together.

        ``without`` names a piece that counts as unknown.
        """
        if left + right == without:
            return self._apart(left, right, without)
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = self._apart(left, right, "")
        return known

    def _apart(self, left: str, right: str, without: str) -> bool:
        for a, a_from, a_until in self._edge(left, 1):
            for b, b_from, b_until in self._edge(right, 0):
                rank = self.rank.get(a + b)
                if rank is not None and a + b != without:
                    at = max(rank, a_from, b_from)
                    # of equal merges the leftmost comes first
                    if at < a_until and at <= b_until:
                        return False
        return True

    def _walk(self, word: str, last: list[str], without: str = "") -> list[str]:
        """Go on from the states of a prefix: last[i] is the piece that ends after i characters."""
        tails, fits = self.tails, self.fits
        for end in range(len(last), len(word) + 1):
            found, start = word[end - 1], end - 2
            while start >= 0:
                piece = word[start:end]
                whole = tails.get(piece)
                if whole is None:
                    break
                if whole and piece != without:
                    before = last[start]
                    fit = not start or (None if without else fits.get((before, piece)))
                    if self._fit(before, piece, without) if fit is None else fit:
                        found = piece
                        break
                start -= 1
            last.append(found)
        return last

    def _marks(self, n: int) -> list[str]:
        """A run of marks.  They merge last, and always the leftmost two that can."""
        runs = [1] * n
        at = 0
        while at + 1 < len(runs):
            if MARK * (runs[at] + runs[at + 1]) in self.ids:
                runs[at:at + 2] = [runs[at] + runs[at + 1]]
                at = max(at - 1, 0)
            else:
                at += 1
        return [MARK * k for k in runs]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word with the marks before it."""
        marks = len(word) - len(word.lstrip(MARK))
        body = word[max(0, marks - 1):]
        if len(body) == 1 and marks:
            pieces = self._marks(marks)
        else:
            shared = 0
            for a, b in zip(body, self.word):
                if a != b:
                    break
                shared += 1
            self.last = self._walk(body, self.last[:shared + 1])
            self.word, pieces, end = body, [], len(body)
            while end:
                pieces.append(self.last[end])
                end -= len(self.last[end])
            pieces.reverse()
            if marks > 1:
                pieces = self._marks(marks) + pieces[1:] if pieces[0] == MARK else self._marks(marks - 1) + pieces
        out: list[int] = []
        for p in pieces:
            if p in self.ids:
                out.append(self.ids[p])
            else:
                out.extend(self.bytes[b] for b in p.encode())
        return out


def _gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions start[i] to start[i] + size[i] for all i, end to end."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class _Memory:
    """Ids of the words seen so far, end to end, and where each word's begin.

    A Python worker keeps its memory from task to task.
    """

    latest: tuple[str, _Memory | None] = ("", None)

    @classmethod
    def of(cls, key: str, vocabulary: tuple[list[str], list[float]]) -> _Memory:
        if cls.latest[0] != key:
            cls.latest = key, cls(Encoder(*vocabulary))
        return cls.latest[1]

    def __init__(self, encoder: Encoder):
        self.encoder, self.known = encoder, {}
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def learn(self, words: set[str]) -> None:
        new = sorted(words.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.__init__(self.encoder)
            new = sorted(words)
        if len(self.encoder.fits) > REMEMBERED_PAIRS:
            self.encoder.fits.clear()
        coded = [self.encoder.encode_word(w) for w in new]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(c) for c in coded], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array([i for c in coded for i in c], np.int32)])


def _encode(batches: Iterator[pa.RecordBatch], memory: _Memory) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and text with the piece ids of each text."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
            words = [memory.encoder.pattern.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
            memory.learn(set().union(*words))
            which = np.fromiter((memory.known[w] for ws in words for w in ws), np.int64, sum(map(len, words)))
            size = memory.start[which + 1] - memory.start[which]
            ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, words)])]
            part = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(memory.ids[_gather(memory.start[which], size)]))],
                names=["doc_id", "text", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], pieces: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id, text and ids with the text that the ids stand for."""
    of = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(MARK, " ").encode() for p in pieces]
    start = np.cumsum([0, *map(len, of)])
    flat = np.frombuffer(b"".join(of), np.uint8)
    for batch in batches:
        texts = []
        for at in range(0, len(batch), 256):
            lists = batch.column("ids").slice(at, 256)
            ids = lists.flatten().to_numpy()
            size = start[ids + 1] - start[ids]
            raw = flat[_gather(start[ids], size)].tobytes()
            counts = lists.value_lengths().fill_null(0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
            # the first mark was put before the text
            texts += [raw[a + (raw[a:a + 1] == b" "):b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text", "ids")), pa.array(texts, pa.string())],
                                         names=["doc_id", "text", "ids", "decoded"])


def _schema(docs: DataFrame, *more: str) -> str:
    return ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", "text string", "ids array<int>", *more])


def encode_texts(docs: DataFrame, vocabulary: tuple[list[str], list[float]]) -> DataFrame:
    """Piece ids of whole texts: doc_id, text and ids.

    ``docs`` has doc_id and text; other columns are left out.  A null or empty
    text has no ids.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, _Memory.of(key, shared.value)), _schema(docs))


def decode_ids(coded: DataFrame, vocabulary: tuple[list[str], list[float]]) -> DataFrame:
    """Texts of piece ids: the columns doc_id, text and ids, and decoded.

    Null ids decode to an empty text, bytes that are no UTF-8 to the
    replacement character.  Blanks come back as blanks; a text that holds the
    mark U+2581 itself gets a blank in its place.
    """
    shared = coded.sparkSession.sparkContext.broadcast(vocabulary[0])
    return coded.select("doc_id", "text", "ids").mapInArrow(
        lambda batches: _decode(batches, shared.value), _schema(coded, "decoded string"))


def encode_and_decode(docs: DataFrame, vocabulary: tuple[list[str], list[float]]) -> DataFrame:
    """Piece ids of whole texts and what they decode to: doc_id, text, ids and decoded.

    The same as decoding what ``encode_texts`` returns, but with one Python
    worker a task instead of two.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decode(_encode(batches, _Memory.of(key, shared.value)), shared.value[0]), _schema(docs, "decoded string"))


def default_vocabulary() -> tuple[list[str], list[float]]:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus as piece ids, decoded again as a check.

    ``lossless`` tells whether the decoded text equals the document's.
    """
    coded = encode_and_decode(spark.read.parquet(f"{base_dir}/documents.parquet"), default_vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
