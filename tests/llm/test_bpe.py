"""The encoder against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardpulse.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " \n", "Hello  it's ΑΣ 123 <|endoftext|> x", "a<|startoftext|>İ\0é é don'T", "a" * 5001, "ab" * 3000, "日本語🙂 ٣\u0085x\x1cy​z", "=" * 999]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def same(library, texts):
    own = bpe.vocabulary(open(FILE, encoding="utf-8").read())
    for text, ids in zip(texts, own.encode(texts).to_pylist()):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids == expected, repr(text)[:80]


def test_odd_texts(library):
    same(library, ODD)


# characters that only the newest Unicode version assigns are letters to one library and not to another
ASSIGNED = st.characters(exclude_categories=["Cn", "Cs", "Co"])


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(ASSIGNED, max_size=60) | st.text("aehint' .<|>", max_size=80), max_size=5))
def test_any_text(library, texts):
    same(library, texts)


def test_round_trip_of_a_table(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "Twice", None)] * 2, "doc_id long, text string, token_ids string")
    rows = bpe.decode(bpe.encode(docs, FILE), FILE).collect()
    assert len(rows) == len(ODD) + 2
    texts = dict(enumerate(ODD)) | {None: "Twice"}
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids) and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), FILE).count() == 0
