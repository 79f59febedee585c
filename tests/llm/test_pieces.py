import os

import sentencepiece
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from velotide.llm.pieces import MODEL_FILE, Encoder, PieceModel, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)
MODEL = PieceModel.load(PATH)
ENCODER = Encoder(MODEL)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("aabthein  \n.,0▁é日🎉"), st.characters(exclude_categories=["Cs"])), max_size=60)))
def test_ids_equal_the_library(texts):
    ids, ends = ENCODER.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == LIBRARY.encode(texts)


def test_long_runs():
    texts = ["a" * 3000, " " * 700, "ab" * 2000 + " " * 20 + "the"]
    ids, ends = ENCODER.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == LIBRARY.encode(texts)


def test_round_trip(corpus):
    rows = decode(encode(corpus, MODEL), MODEL).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        assert r.decoded == (r.text or "") == LIBRARY.decode(r.ids) and r.node == (None if r.k1 is None else "k")


def test_any_ids_decode_as_in_the_library(spark):
    lists = [[], None, [3 + 0xE6, 3 + 0x97], [0, 300], [1, 28705, 2], [400, 3 + 0xFF, 401]]
    got = decode(spark.createDataFrame([(x,) for x in lists], "ids array<int>"), MODEL).collect()
    assert [r.decoded for r in got] == [LIBRARY.decode(x or []) for x in lists]


def test_empty_table(corpus):
    assert encode(corpus.where(F.lit(False)), MODEL).count() == 0
