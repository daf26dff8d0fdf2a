"""Sentence pieces against the sentencepiece library, with the model's own and a fuller normalisation."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from spreadledger.llm import sentence_pieces as module
from spreadledger.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces

ODD = [
    None, "", " ", "   ", "a", " a ", "a  b", "▁", "x▁", "▁ ▁ ", "\x00", "\t\n x\r\n", "ﬁne ① Ａｂｃ", "é ẹ́ q́",
    "　全角　スペース", "😀👩‍👩‍👧 é", "​  x", "<s> </s> <unk>", "ｶﾞｷﾞ ㌔㌢", "한국어 각 각", "ẛ̣ ﷺ", "end ▁▁  ",
]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def normalising_model(folder, single: bool) -> str:
    """The same pieces behind a normalisation with many rules."""
    model = sentencepiece_model_pb2.ModelProto.FromString(open(model_path(), "rb").read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    ).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = single
    path = folder / f"{single}.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    letters = list("abcdeé  \n▁.,'12") + ["ﬁ", "́", "̧", "の", "ｶ", "ﾞ", "😀", "　", "①", "the ", "ing "]
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]


def check(found, library, text):
    expected = library.encode(text or "", return_type="proto").pieces
    assert found.ids == [x.id for x in expected], repr(text)
    assert found.edges[:-1] == [x.begin for x in expected], repr(text)
    if expected:
        assert found.edges[1:] == [x.end for x in expected], repr(text)


@pytest.mark.parametrize("kind", ["given", "all spaces", "single spaces"])
def test_equals_the_library(spark, tmp_path, kind):
    path = model_path() if kind == "given" else normalising_model(tmp_path, kind == "single spaces")
    library = SentencePieceProcessor(model_file=path)
    texts = dict(enumerate(made_up_texts(len(kind))))
    rows = [(i, text, [1], "clash") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, edges string")
    found = encode_pieces(docs, path, decoded=True).collect()
    again = decode_pieces(encode_pieces(docs, path), path).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        check(row, library, texts[row.doc_id])
        assert row.text == library.decode(row.ids)


def test_very_long_texts_are_encoded_in_parts(spark, monkeypatch):
    monkeypatch.setattr(module, "SLICE_BYTES", 50)
    rng = random.Random(3)
    text = "".join(rng.choices(["the ", "é", "  ", "b ", "c", "\n", "😀 ", "word "], k=2000))
    library, pieces = SentencePieceProcessor(model_file=model_path()), PieceEncoder(model_path())
    ids, begins, stop = module._in_parts(pieces, text)
    expected = library.encode(text, return_type="proto").pieces
    assert ids.tolist() == [x.id for x in expected]
    assert begins.tolist() == [x.begin for x in expected] and stop == len(text.encode())
    part = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a b", text, None]})
    out = pa.Table.from_batches(module._encoded(iter([part]), model_path())).to_pylist()
    assert [len(r["edges"]) - len(r["ids"]) for r in out] == [1, 1, 1]
    assert out[1]["ids"] == ids.tolist() and out[0]["ids"] == library.encode("a b") and out[2]["edges"] == [0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs)).collect() == []
