"""SentencePiece tokens of whole texts, each with the bytes of the text that it stands for.

A text is normalised by the character map compiled into the model: at every place the longest rule that
fits is applied, and each normalised byte keeps the place in the text it came from. The model then cuts the
normalised text into pieces, whose bounds lead back to bytes of the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from llm.common import table

SPACE = "▁"
BYTE, CONTROL, UNKNOWN, USER_DEFINED = map(
    model_format.ModelProto.SentencePiece.Type.Value, ("BYTE", "CONTROL", "UNKNOWN", "USER_DEFINED"))
#: Words whose pieces a worker remembers.
KNOWN = 100_000


def rules_of(charsmap: bytes) -> dict[str, str]:
    """The replacements of a compiled character map.

    It holds the byte length of a double-array trie, the trie and the replacements, each ended by a zero
    byte. A cell of the trie has its label in bits 0-7, a mark in bit 8 if a key ends there and the distance
    to its children in bits 10-30, times 256 if bit 9 is set; a key's value lies at the child with label 0.
    All keys are read level by level.
    """
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    cells, texts = np.frombuffer(charsmap, "<u4", size // 4, 4), charsmap[4 + size:]

    def children(at: np.ndarray) -> np.ndarray:
        return at ^ ((cells[at] >> 10) << ((cells[at] & 512) >> 6))

    rules, labels = {}, np.arange(1, 256, dtype=np.uint32)
    keys, bases = [b""], children(np.zeros(1, np.uint32))
    while keys:
        tried = bases[:, None] ^ labels
        inside = tried < len(cells)
        parent, label = np.nonzero(inside & ((cells[np.where(inside, tried, 0)] & 0x800000FF) == labels))
        at = tried[parent, label]
        keys, bases = [keys[p] + bytes([n + 1]) for p, n in zip(parent, label)], children(at)
        for i in np.flatnonzero(cells[at] & 256):
            start = int(cells[bases[i]] & 0x7FFFFFFF)
            rules[keys[i].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return rules


class Normalizer:
    """Text as a model wants it, and where each byte of it comes from."""

    def __init__(self, spec):
        self.rules = rules_of(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.longest = max(map(len, self.rules), default=0)
        alone = {key for key in self.rules if len(key) == 1}
        first, second = ({key[i] for key in self.rules if len(key) > 1} for i in (0, 1))
        chars = [re.escape("".join(sorted(found))) for found in (alone, first, second)]
        #: Places where a rule may apply; elsewhere the text stays as it is.
        self.places = re.compile(f"[{chars[0]}]|[{chars[1]}](?=[{chars[2]}])" if second else f"[{chars[0]}]") \
            if self.rules else None

    def parts(self, text: str) -> Iterator[tuple[str, str | None]]:
        """The text in parts: (source, replacement), or (source, None) where it stays as it is."""
        done = at = 0
        while self.places and (found := self.places.search(text, at)):
            start = found.start()
            key = next((text[start:start + n] for n in range(self.longest, 0, -1)
                        if text[start:start + n] in self.rules and start + n <= len(text)), None)
            at = start + len(key or " ")
            if key:
                if done < start:
                    yield text[done:start], None
                yield key, self.rules[key]
                done = at
        if done < len(text):
            yield text[done:], None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the byte of ``text`` it starts at."""
        if not text:
            return "", np.zeros(1, np.int32)
        made, places, done = [], [], 0
        for source, replaced in self.parts(text):
            size = len(source.encode())
            made.append((source if replaced is None else replaced).encode())
            places.append(np.arange(done, done + size, dtype=np.int32) if replaced is None
                          else np.full(len(made[-1]), done, np.int32))
            done += size
        plain, places = b"".join(made), np.r_[np.concatenate(places), np.int32(done)]
        blank = np.frombuffer(plain, np.uint8) == 32
        if self.squeeze:
            kept = ~(blank & np.r_[True, blank[:-1]])
            end = len(plain.rstrip(b" "))
            kept[end:] = False
            plain, blank, places = bytes(np.frombuffer(plain, np.uint8)[kept]), blank[kept], np.r_[places[:-1][kept], places[end]]
        if self.prefix and plain:
            plain, blank, places = b" " + plain, np.r_[True, blank], np.r_[places[0], places]
        wide = len(SPACE.encode())
        return plain.decode().replace(" ", SPACE), np.repeat(places, np.r_[np.where(blank, wide, 1), 1])


class Encoder:
    """Ids and source bytes of texts by one model file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = model_format.ModelProto.FromString(file.read())
        if model.trainer_spec.treat_whitespace_as_suffix or any(p.type == USER_DEFINED for p in model.pieces):
            raise ValueError("models with word-end marks or user-defined pieces are not supported")
        self.normalize = Normalizer(model.normalizer_spec)
        #: Bytes of each piece; -1 where only the text tells.
        self.sizes = np.array([{BYTE: 1, CONTROL: 0, UNKNOWN: -1}.get(p.type, len(p.piece.encode())) for p in model.pieces])
        #: No piece goes on over the start of a word, so words can be cut one by one.
        whole = any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        self.words = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        model.normalizer_spec.Clear()
        for setting in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(model.normalizer_spec, setting, False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, texts: list[str], end: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in turn, where each text's begin, and each piece's first byte and the byte after it."""
        normal = [self.normalize(text) for text in texts]
        words = [self.words.findall(text) for text, _ in normal]
        fresh = list(set(chain.from_iterable(words)) - self.known.keys())
        self.known.update(zip(fresh, map(tuple, self.pieces.encode(fresh, num_threads=1))))
        last = (self.whole.eos_id(),) if end else ()
        found = [[*chain.from_iterable(map(self.known.__getitem__, cut)), *last] for cut in words]
        if len(self.known) > KNOWN:
            for word in fresh:
                del self.known[word]
        counts = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        sizes = self.sizes[ids]
        if (sizes < 0).any():
            surfaces = chain.from_iterable(chain(*self.pieces.encode(cut, out_type=str), last) for cut in words)
            sizes = np.where(sizes < 0, [len(str(piece).encode()) for piece in surfaces], sizes)
        # Each text has one place more than normalised bytes: its end.
        places, text = np.concatenate([np.zeros(0, np.int32), *(at for _, at in normal)]), np.repeat(np.arange(len(texts)), counts)
        ends = np.cumsum(sizes) + text
        return ids, np.r_[0, np.cumsum(counts)].astype(np.int32), places[ends - sizes], places[ends]


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: str, text: str = "text", end: bool = True) -> DataFrame:
    """``docs`` with ids, begins and ends: the tokens of each text and the UTF-8 bytes each stands for.

    Spans follow each other without gaps. Where a rule's replacement became several pieces, the last has the
    replaced bytes and the others are empty. Null texts count as empty, which have no token but the ``end`` id. Repeated
    rows stay; columns of ``docs`` named like the new ones are replaced. ``model`` is a file on every worker.
    """
    kept = docs.drop("ids", "begins", "ends")
    schema = kept.select("*", *[F.lit(None).cast("array<int>").alias(c) for c in ("ids", "begins", "ends")]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = encoder(model)
        for whole in batches:
            for at in range(0, len(whole), 250):
                batch = whole.slice(at, 250)
                ids, offsets, begins, ends = cut([t or "" for t in batch.column(text).to_pylist()], end)
                lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(column)) for column in (ids, begins, ends)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "ids", "begins", "ends"])

    return kept.mapInArrow(run, schema)


def decode(ids: Column, model: str) -> Column:
    """The text that a list of ids stands for; null for a null list."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        whole = encoder(model).whole
        for batch in batches:
            yield batch.map(lambda row: None if row is None else whole.decode(row.tolist()))
    return run(ids)


def encode_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, as a digest, and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tokens = encode(docs, default_model()).select("doc_id", "ids")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                         F.sha2(decode(F.col("ids"), default_model()), 256).alias("decoded_sha256"))
