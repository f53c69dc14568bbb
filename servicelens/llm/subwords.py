"""BPE encoding that encodes what documents share only once.

A text is cut after white space where a rolling hash of the bytes before it
says so, so equal passages give equal chunks wherever they stand. Chunks that a
Python worker has met are not encoded again; in new chunks the same holds for
words, which such a tokenizer encodes one by one. At each cut, the words on its
two sides are encoded together: where that disagrees with the chunks' own ids,
the chunks are encoded as one piece, until all cuts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from servicelens.llm.arrow import map_batches, texts_of

_CUT_ONE_IN = 128
# A machine runs several Python workers, and each remembers words and chunks of its own.
_REMEMBERED_WORDS = 150_000
_REMEMBERED_CHUNK_BYTES = 16 << 20
_GROUP_BYTES = 1 << 18
_MARK = b"\x00"


class ChunkEncoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = {number: token for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.mark_ids = self._direct(_MARK)
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0

    def _direct(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of `words`; when full, words go that were not met since it was last full."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > _REMEMBERED_WORDS:
            self.older_words, self.words, new = self.words, {}, words
        known = {word for word in new if word in self.older_words}
        self.words.update((word, self.older_words[word]) for word in known)
        new = [word for word in new.difference(known) if _MARK not in word]
        if new:
            # One call for all of them, with a mark between that none of them holds.
            ids = np.frombuffer(self._direct((b" " + _MARK + b" ").join(new)), "<u4")
            ends = np.flatnonzero(ids == np.frombuffer(self.mark_ids, "<u4")[0])
            self.words.update(zip(new, (part.tobytes() for part in _split(ids, ends))))
        self.words.update((word, self._direct(word)) for word in words if _MARK in word)

    def _chunks(self, texts: list[bytes]) -> list[bytes]:
        new = {text: text.split() for text in texts if text not in self.chunks}
        self._learn({word for words in new.values() for word in words})
        if self.chunk_bytes > _REMEMBERED_CHUNK_BYTES:
            found = {text: self.chunks[text] for text in texts if text not in new}
            self.chunks, self.chunk_bytes = found, sum(map(len, found)) + sum(map(len, found.values()))
        for text, words in new.items():
            self.chunks[text] = ids = b"".join(map(self.words.__getitem__, words))
            self.chunk_bytes += len(text) + len(ids)
        return [self.chunks[text] for text in texts]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        pieces = []
        for text in texts:
            cuts = [0, *cut_points(text).tolist(), len(text)]
            pieces.append([text[a:b] for a, b in zip(cuts, cuts[1:])])
        ids = iter(self._chunks([piece for parts in pieces for piece in parts]))
        return [b"".join(self._repaired(parts, [next(ids) for _ in parts])) for parts in pieces]

    def _repaired(self, pieces: list[bytes], ids: list[bytes]) -> list[bytes]:
        at = 1
        while at < len(pieces):
            if self._agrees(pieces[at - 1], pieces[at]):
                at += 1
                continue
            pieces[at - 1 : at + 1] = [pieces[at - 1] + pieces[at]]
            ids[at - 1 : at + 1] = [self._direct(pieces[at - 1])]
        return ids

    def _word(self, word: bytes) -> bytes:
        ids = self.words.get(word)
        return self._direct(word) if ids is None else ids

    def _agrees(self, left: bytes, right: bytes) -> bool:
        before = left.rsplit(None, 1)[-1:]
        after = right.split(None, 1)[:1]
        if not before or not after:
            return True
        return self._direct(before[0] + b" " + after[0]) == self._word(before[0]) + self._word(after[0])

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # then tokens are joined as they are
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def _split(ids: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The runs of ids between the positions in `ends`."""
    first = 0
    for end in [*ends.tolist(), len(ids)]:
        yield ids[first:end]
        first = end + 1


def cut_points(text: bytes, one_in: int = _CUT_ONE_IN) -> np.ndarray:
    """Positions just after the white space where a hash of the four bytes before it is 0 modulo `one_in`."""
    if len(text) < 6:
        return np.zeros(0, np.int64)
    part = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero((part == 32) | ((part >= 9) & (part <= 13)))
    spaces = spaces[(spaces >= 4) & (spaces < len(text) - 1)]
    rolled = np.zeros(len(spaces), np.uint32)
    for back in range(4, 0, -1):
        rolled = rolled * np.uint32(0x01000193) + part[spaces - back]
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return spaces[(rolled >> np.uint32(8)) % np.uint32(one_in) == 0] + 1


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer)


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts with a `tokenizers` file whose tokens never span white space, and decode the ids again.

    Returns `doc_id`, `ids` (binary: little-endian unsigned 32-bit integers,
    without added special tokens), `n_tokens` and `decoded`, one row per input
    row. Null and empty texts have no tokens. Repeated rows and rows without a
    doc_id are encoded like any other. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _encoder(content)
        for batch in batches:
            first, size, texts = 0, 0, []
            for row, text in enumerate(texts_of(batch.column(1)), 1):
                texts.append(text)
                size += len(text)
                if size > _GROUP_BYTES or row == batch.num_rows:
                    ids = encoder.encode(texts)
                    yield {
                        "doc_id": batch.column(0).slice(first, row - first),
                        "ids": ids,
                        "n_tokens": [len(i) // 4 for i in ids],
                        "decoded": [encoder.decode(i) for i in ids],
                    }
                    first, size, texts = row, 0, []

    return map_batches(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, n_tokens long, decoded string")


def report(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens per document, with digests of the ids and of the decoded text."""
    return encode_documents(documents, tokenizer_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
