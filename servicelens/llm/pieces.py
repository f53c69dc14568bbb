"""SentencePiece encoding that segments each distinct word once.

Where no piece of a model holds a white-space marker after another character,
segmentation never crosses the gap before a marked word. Texts are cut there;
a table holds the ids of every distinct marked word, and a text's ids are those
of its words, joined by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from servicelens.llm.arrow import map_batches, ragged, texts_of

_MARK = "▁"
_MARKED_WORD = re.compile(" *[^ ]+| +")
_TABLE_WORDS = 500_000
_TABLE_WORD_LENGTH = 200
_GROUP_BYTES = 1 << 20


class WordTable:
    """Encodes texts through a table of the marked words met so far; ids are 32-bit integers."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        if any(re.search(f"[^{_MARK}]{_MARK}", self.model.id_to_piece(i)) for i in range(self.model.vocab_size())):
            raise ValueError("pieces of this model cross white-space markers, so words cannot be encoded one by one")
        if self.model.normalize("a  Ａ\n ") != f"{_MARK}a{_MARK}{_MARK}Ａ\n{_MARK}":
            raise ValueError("this model changes texts before it cuts them; only plain markers are supported")
        self.words: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The model puts a marker before what it encodes, which stands for the word's first space."""
        for word, ids in zip(words, self.model.encode([word[1:] for word in words], num_threads=1)):
            yield word, array("i", ids if word != " " else [self.model.piece_to_id(_MARK)]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [_MARKED_WORD.findall(" " + text.replace(_MARK, " ")) if text else [] for text in texts]
        met = set().union(*parts)
        if len(self.words) > _TABLE_WORDS:
            self.words = {word: self.words[word] for word in met if word in self.words}
        table = self.words
        new = [word for word in met if word not in table]
        table.update(self._segment(new))
        ids = [np.frombuffer(b"".join(map(table.__getitem__, words)), np.int32) for words in parts]
        for word in new:
            if len(word) > _TABLE_WORD_LENGTH:
                del table[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode whole texts with a `sentencepiece` model file, and decode the ids again.

    Returns `doc_id`, `ids` (array of int, without begin or end ids) and
    `decoded`, one row per input row. Null and empty texts have no ids and
    decode to an empty text. Repeated rows and rows without a doc_id are
    encoded like any other. Other columns are ignored. Models whose pieces
    cross white-space markers, or that rewrite texts first, are refused.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = _table(model)
        for batch in batches:
            first, size, texts = 0, 0, []
            for row, text in enumerate(texts_of(batch.column(1)), 1):
                texts.append(text.decode())
                size += len(text)
                if size > _GROUP_BYTES or row == batch.num_rows:
                    ids = table.encode(texts)
                    yield {
                        "doc_id": batch.column(0).slice(first, row - first),
                        "ids": ragged(ids, pa.int32()),
                        "decoded": [table.decode(i) for i in ids],
                    }
                    first, size, texts = row, 0, []

    return map_batches(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def report(documents: DataFrame, model_file: str) -> DataFrame:
    """Number of ids per document, with digests of the ids and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_documents(documents, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
