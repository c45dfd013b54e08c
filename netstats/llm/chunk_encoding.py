"""BPE encoding that reuses the ids of passages shared by documents.

Each text is cut into content-defined chunks, so a passage that documents share
gives the same chunks in all of them. A chunk is encoded once and its ids are
kept for later documents. Words at a chunk's edges may be cut in two there, so
every join is repaired: the text around it is encoded again, out to the nearest
place on either side where the encoding of the chunk and of the whole text must
agree. If a chunk has no such place, the repair runs on through it. The ids are
exactly those of the whole text.

A worker process keeps chunks for all documents that it meets, up to a fixed
number of bytes; then it starts afresh. That bounds memory and never changes
an id.

Nulls and odd rows: a null text counts as empty and has no ids. Every row gives
one row, repeated ones too. Extra columns are ignored. An empty table gives no
rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from netstats.llm.chunks import split_chunks
from netstats.llm.tokens import encode, load_encoding, tokenizer_path

# Between a word character and a space that starts another word, every text is
# split in the same way whatever stands further left or right.
AGREED = re.compile(r"(?<=\w) (?=\w)")
LAST_AGREED = re.compile(r"(?s).*\w( )(?=\w)")

CACHE_BYTES = 48 << 20


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the ids of chunks it has met."""

    def __init__(self, encoding: tiktoken.Encoding, cache_bytes: int = CACHE_BYTES):
        self.encoding = encoding
        self.cache_bytes = cache_bytes
        self.used = 0
        self.reused = 0
        self._kept: dict[bytes, tuple[str, np.ndarray, str] | str] = {}

    def _parts(self, chunk: bytes) -> tuple[str, np.ndarray, str] | str:
        """A chunk as (text before the first agreed place, ids up to the last, text after),
        or as plain text when it has no two such places."""
        known = self._kept.get(chunk)
        if known is not None:
            self.reused += 1
            return known
        text = chunk.decode()
        first, last = AGREED.search(text), LAST_AGREED.match(text)
        if first is None or last is None or last.start(1) <= first.start():
            parts: tuple[str, np.ndarray, str] | str = text
            size = 2 * len(chunk)
        else:
            a, b = first.start(), last.start(1)
            ids = encode(self.encoding, text[a:b])
            parts = text[:a], ids, text[b:]
            size = len(chunk) + ids.nbytes
        if self.used + size > self.cache_bytes:
            self._kept.clear()
            self.used = 0
        self._kept[chunk] = parts
        self.used += size
        return parts

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text as a uint32 array."""
        out: list[np.ndarray] = []
        join: list[str] = []
        for chunk in split_chunks((text or "").encode()):
            parts = self._parts(chunk)
            if isinstance(parts, str):
                join.append(parts)
                continue
            before, ids, after = parts
            out += [encode(self.encoding, "".join([*join, before])), ids]
            join = [after]
        out.append(encode(self.encoding, "".join(join)))
        return np.concatenate(out).astype("<u4", copy=False)


class Decoder:
    """Turns ids back into text through a table of every token's bytes."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.table = [b""] * encoding.n_vocab
        for token in range(encoding.n_vocab):
            self.table[token] = encoding.decode_single_token_bytes(token)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tools(path: str) -> tuple[ChunkEncoder, Decoder]:
    encoding = load_encoding(path)
    return ChunkEncoder(encoding), Decoder(encoding)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every document.

    ``ids`` holds the ids as little-endian 32-bit integers, and ``decoded`` is
    the text that they give back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _tools(tokenizer_path(tokenizer))
        for batch in batches:
            # A few documents at a time, so that long ones do not pile up.
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [encoder.encode(value.as_py()) for value in rows.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array([decoder.decode(x) for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, ids binary, decoded string")
