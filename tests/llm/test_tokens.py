"""Token ids, packed sequences and token files against the tokenizer itself, on whole small texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripyard.llm import tokens
from tripyard.llm.packing import difference, pack, pack_documents
from tripyard.llm.token_files import read_tokens, token_digests, write_tokens
from tripyard.llm.tokens import encoder, tokenizer_path

# Made-up texts with odd white space, special-token text, combining marks and a very long text.
TEXTS = ["Trips end at dusk, don't they?", "", None, "a\x1cb  c\x85d　e 12x !'s", "<|endoftext|>x y", "İKK É ́a\t\n",
         "one two three. " * 1500, "Trips end at dusk, don't they?"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")


def expected(text, end):
    ids = Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


def test_encoder_equals_tokenizer():
    for text in TEXTS:
        assert list(encoder(tokenizer_path()).encode([text]))[0] == expected(text, 0)[:-1].tobytes()


def test_encoder_keeps_accents_with_the_marks_behind_them():
    for text in ["\u0958, \u0130; \u0915.", "\u0958\u0130!? a\u0301, \u00e9,, x\u00b2. ,", "e\u0301."]:
        assert list(encoder(tokenizer_path()).encode([text])) == [expected(text, 0)[:-1].tobytes()]


def test_encoder_looks_distinct_words_up_once_and_may_forget_them(monkeypatch):
    fresh, asked = tokens.TextEncoder(tokenizer_path()), []
    learn = fresh._learn
    monkeypatch.setattr(fresh, "_learn", lambda new: (asked.extend(new), learn(new)))
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 3)
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 40)
    texts = ["dusk, dusk. dusk! dusk", "", None, "trips\nend; trips end", "dusk;", *TEXTS]
    assert list(fresh.encode(texts)) == [expected(t, 0)[:-1].tobytes() for t in texts]
    assert asked[:6] == ["dusk", ",", ".", "!", "trips", "end"]
    assert list(fresh.encode([])) == []


def test_pieces_cover_every_document_once(docs):
    rows = pack_documents(docs, capacity=64, grain=8).collect()
    places, pieces = {}, {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
    for i, text in enumerate(TEXTS):
        assert b"".join(ids for _, ids in sorted(pieces[i])) == expected(text, 1).tobytes()
    for spots in places.values():
        at = 0
        for offset, length in sorted(spots):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(docs.limit(0)).count() == 0


def test_differencing_balances():
    assert sorted(sum(s) for s in [[[8, 7, 6, 5, 4][i] for i in part] for part in difference([8, 7, 6, 5, 4], 2)]) == [14, 16]
    draw = random.Random(3)
    sizes = [draw.randint(1, 100) for _ in range(400)]
    parts = pack(sizes, 200)
    assert sorted(i for p in parts for i in p) == list(range(400))
    assert max(sum(sizes[i] for i in p) for p in parts) <= 200
    assert len(parts) <= 1.03 * sum(sizes) / 200 + 1


def test_token_files_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "ids")
    write_tokens(docs, path)
    start = 0
    rows = sorted(token_digests(spark, path).collect())
    ids = {r["doc_id"]: r["ids"] for r in read_tokens(spark, path).collect()}
    assert len(rows) == len(TEXTS)
    for r, text in zip(rows, TEXTS):
        want = expected(text, 2)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want), zlib.crc32(want.tobytes()))
        assert ids[r["doc_id"]] == want.tolist()
        start += len(want)


def test_short_texts_fill_their_sequences(spark):
    rows = pack_documents(spark.createDataFrame([(i, "a short text") for i in range(4000)], "doc_id long, text string").coalesce(1)).collect()
    assert len(rows) == 4000
    assert len({r["sequence_id"] for r in rows}) <= 1.03 * sum(r["length"] for r in rows) / 2048 + 1
