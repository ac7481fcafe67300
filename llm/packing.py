"""Packing documents into training windows by best-fit decreasing.

Each task tokenizes its documents, cuts long ones into full windows and fits the rest, largest
first, into the tightest window with room, which a segment tree over remaining capacities finds.
Tasks pack blocks of bounded size on their own, so token ids never cross the network.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import table

WINDOW = 2048
END = 1
#: Documents are packed together until they hold this many tokens.
BLOCK_TOKENS = 4_000_000
#: A worker process keeps the ids of so many chunks, some 250 bytes each.
KNOWN = 1_400_000
#: A window that would need more padding than this is cut into windows of a power of two.
PADDING = 8


#: How byte-level vocabularies spell bytes that aren't printable in Latin-1: by the letters from code point 256 on.
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class Encoder:
    """Token ids of texts, with the ids of chunks seen before kept, up to ``room`` chunks.

    Valid for tokenizers that lower-case texts, drop white space and never join tokens across it or
    between letters and punctuation, as word-level BPE with word ends does: a text's ids are those
    of its chunks in turn.
    """

    #: With these, lower-casing first may differ from the tokenizer's own or form a special token.
    CASED = ("<|", "\u03a3", "\u0130")
    MARK = "\0"

    def __init__(self, path: str, room: int = KNOWN):
        from tokenizers import Tokenizer
        self.tokenizer, self.room, self.known = Tokenizer.from_file(path), room, {"": b""}
        self.mark = self.encode(self.MARK)
        self.stops = {stop: self.encode(stop).tobytes() for stop in ".,"}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, chunks: set[str]) -> None:
        """Encode many chunks at once, with a mark after each by which the ids are told apart."""
        stopped = {c for c in chunks if c[-1] in self.stops and "a" <= c[-2:-1] <= "z"}
        odd = {c for c in chunks if self.MARK in c}
        plain = [c for c in chunks - stopped - odd | {c[:-1] for c in stopped - odd} if c not in self.known]
        for chunk in plain:  # a plain word needs only the model
            if chunk.isalpha() and chunk == chunk.lower() and is_normalized("NFC", chunk):
                spelt = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(BYTE_LETTERS)
                self.known[chunk] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelt)]).tobytes()
        plain = [c for c in plain if c not in self.known]
        for start in range(0, len(plain), 10_000):
            part = plain[start:start + 10_000]
            text = "".join([f"{c} {self.MARK} " for c in part])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark[0]).tolist()
            data, at = ids.tobytes(), 0
            for chunk, end in zip(part, ends, strict=True):
                self.known[chunk] = data[4 * at:4 * end]
                at = end + 1
        for chunk in odd:
            self.known[chunk] = self.encode(chunk).tobytes()
        for chunk in stopped - odd:
            self.known[chunk] = self.known[chunk[:-1]] + self.stops[chunk[-1]]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        found, waiting, new = [], [], set()
        for text in texts:
            low = text.lower()  # where that lets accents join, the tokenizer itself keeps them apart
            text = text if any(mark in text for mark in self.CASED) or not is_normalized("NFC", low) else low
            chunks = text.replace("\n", " ").split(" ")
            codes = list(map(self.known.get, chunks))
            if None in codes:
                gaps = [k for k, code in enumerate(codes) if code is None]
                names = [chunks[k] for k in gaps]
                waiting.append((len(found), codes, gaps, names))
                new.update(names)
                found.append(b"")
            else:
                found.append(b"".join(codes))
        if len(self.known) + len(new) > self.room:
            self.known = dict(islice(self.known.items(), self.room // 2))  # frequent chunks were learned first
        self.learn(new)
        for at, codes, gaps, names in waiting:
            for k, name in zip(gaps, names):
                codes[k] = self.known[name]
            found[at] = b"".join(codes)
        return found


@cache
def encoder(path: str, room: int) -> Encoder:
    """One encoder per worker process, whose known chunks serve all its tasks."""
    return Encoder(path, room)


class OpenWindows:
    """Open windows by remaining capacity; a segment tree counts those in each capacity range."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count, self.at = [0] * (2 * self.leaves), [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, window_id: int) -> None:
        if room:
            self.at[room].append(window_id)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The open window with the least room that is at least ``need``, now closed."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # right children have no sibling with more room
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.at[room].pop()


def fit(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length) over documents of the given token counts."""
    windows, rest = [], []
    for doc, n in enumerate(lengths):
        windows += [[(doc, start, window)] for start in range(0, n - window + 1, window)]
        if n % window:
            rest.append((n % window, doc))
    tree = OpenWindows(window)
    for n, doc in sorted(rest, key=lambda x: (-x[0], x[1])):
        room, at = tree.take(n) or (window, len(windows))
        if at == len(windows):
            windows.append([])
        windows[at].append((doc, lengths[doc] - n, n))
        tree.put(room - n, at)
    return [part for own in windows for part in trim(own, window)]


def trim(pieces: list[tuple[int, int, int]], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """A window as it is if it is nearly full, else cut into windows of a power of two, which need no padding."""
    used = sum(n for *_, n in pieces)
    if window - used <= PADDING:
        yield pieces
        return
    todo = pieces[::-1]
    for bit in range(used.bit_length() - 1, -1, -1):
        room, own = used & 1 << bit, []
        while room:
            doc, start, n = todo.pop()
            own.append((doc, start, min(n, room)))
            if n > room:
                todo.append((doc, start + room, n - room))
            room -= own[-1][2]
        if own:
            yield own


SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END, known: int = KNOWN) -> DataFrame:
    """Pieces of the texts of ``docs`` (doc_id, text), each with its token ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit ids. Every text ends with ``end``; a null or empty
    text is that id alone. Every id of every row lies in one piece; repeated rows are packed each.
    Pieces of one sequence lie gapless from offset 0. Other columns are ignored; no rows, no pieces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    last = np.array([end], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, context = encoder(tokenizer, known), TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 36
        ids, codes, total = [], [], 0

        def packed():
            nonlocal sequence
            windows = fit([len(c) // 4 for c in codes], window)
            for low in range(0, len(windows), 500):
                rows = []
                for own in windows[low:low + 500]:
                    at = 0
                    for doc, start, n in own:
                        rows.append((ids[doc], start, n, codes[doc][4 * start:4 * (start + n)],
                                     len(codes[doc]) // 4, sequence, at))
                        at += n
                    sequence += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, t) for column, t in zip(zip(*rows), types)], names=names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            types[0] = batch.schema.field(0).type
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                ids += part.column(0).to_pylist()
                codes += [code + last for code in encode([text or "" for text in part.column(1).to_pylist()])]
                total += sum(map(len, codes[len(codes) - len(part):])) // 4
                if total >= BLOCK_TOKENS:
                    yield from packed()
                    ids, codes, total = [], [], 0
        if codes:
            yield from packed()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, {SCHEMA}")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_table(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents of the folder, with a checksum of their ids."""
    return digest(pack(table(spark, folder, "documents"), tokenizer or default_tokenizer()))


def digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
