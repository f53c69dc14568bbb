"""SentencePiece ids and round trips against the library itself."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from servicelens.llm import pieces
from tests.llm.documents import corpus, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=FILE)


def test_same_ids_as_the_library(spark, model):
    pick = random.Random(2)
    parts = [" ", "  ", "   ", "▁", "\n", "\t", "a", "the", "é", "日本", "😀", "<s>", "</s>", "\x00", "ab", "　", " ", "x" * 300]
    rows = corpus(6) + [(3_000_000 + i, "".join(pick.choice(parts) for _ in range(pick.randrange(25)))) for i in range(2_000)]
    rows += [(None, " no id "), (3_000_000, "the same id")]
    got = [(r["doc_id"], r["ids"], r["decoded"]) for r in pieces.encode_documents(frame(spark, rows), FILE).collect()]
    ids = [(doc_id, model.encode(text or "")) for doc_id, text in rows]
    assert sorted(got, key=repr) == sorted([(doc_id, i, model.decode(i)) for doc_id, i in ids], key=repr)


def test_table_starts_anew_when_full(monkeypatch, model):
    monkeypatch.setattr(pieces, "_TABLE_WORDS", 50)
    with open(FILE, "rb") as file:
        table = pieces.WordTable(file.read())
    texts = [text or "" for _, text in corpus(8)]
    for at in range(0, len(texts), 5):
        assert [i.tolist() for i in table.encode(texts[at : at + 5])] == model.encode(texts[at : at + 5])


def test_digests(spark, model):
    got = pieces.report(frame(spark, [(1, "two  words"), (2, None)]), FILE).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = model.encode("two  words")
    assert {tuple(r) for r in got} == {
        (1, len(ids), digest(",".join(map(str, ids))), digest("two  words")),
        (2, 0, digest(""), digest("")),
    }
    assert pieces.report(frame(spark, []), FILE).collect() == []
