"""Token ids, source bytes and character rules against the library that the models come from."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from llm.pieces import Normalizer, decode, default_model, encode

#: Invented texts with everything that a model treats in its own way.
TEXTS = ["", None, " ", "  two  blanks ", "a\tb\r\nc", "<s> </s> <0x41> ▁ ▁▁x", "héllo wörld", "é ﬁ ① 한국", "𝄞 龘 \u0000x",
         "word " * 30_000, "x" * 5_000, "​﻿", "same", "same"]


def test_ids_spans_and_decoded_text_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = encode(docs, default_model()).withColumn("back", decode("ids", default_model())).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row.text or ""
        assert row.ids == library.encode(text, add_eos=True) and row.back == library.decode(row.ids)
        assert row.begins == [0, *row.ends[:-1]] and row.ends[-1] == len(text.encode())
        for i, begin, end in zip(row.ids, row.begins, row.ends):
            piece = library.id_to_piece(i).replace("▁", " ")
            if not library.is_byte(i) and not library.is_control(i):
                assert text.encode()[begin:end].decode().replace("▁", " ") in (piece, piece[1:])
    assert encode(docs.limit(0), default_model()).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_character_rules_match_the_library(rule, squeeze):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=squeeze, escape_whitespaces=True)
    own = Normalizer(model_format.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    rnd, keys = random.Random(3), sorted(own.rules)
    for _ in range(3000):
        text = "".join(rnd.choice([rnd.choice(keys), " ", "a", "é", "ﬁ", "　", "\t"]) for _ in range(rnd.randint(0, 12)))
        normal, places = own(text)
        expected, offsets = library.normalize(text, with_offsets=True)
        at = [places[len(normal[:i].encode())] for i in range(len(normal) + 1)]
        assert normal == expected
        assert not normal or [len(text.encode()[:place].decode()) for place in at] == list(offsets)
