"""Packing of documents into training sequences of one length and even cost.

Each document's ids (with an end id) are cut into pieces of at most one
sequence. The pieces are dealt at random into groups of bounded size. Within a
group they are taken in descending order of estimated cost (linear in length
plus quadratic for attention inside the piece), and each goes to the sequence
that has cost least so far among those with room.

Nulls and odd rows: a null or empty text is a document of its end id alone.
Repeated rows are packed as often as they occur. Extra columns are ignored.
An empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.llm.tokens import encode, load_encoding, tokenizer_path
from netstats.operators.iterate import materialize

GROUP_TOKENS = 1 << 22  # tokens packed by one task at a time
GROUP_PIECES = 1 << 17  # pieces packed by one task at a time


def document_pieces(docs: DataFrame, capacity: int, end_id: int = 0,
                    tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: each document cut into pieces.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path(tokenizer))
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.append(encode(encoding, value.as_py()), end_id).astype("<u4")
                for at in range(0, len(ids), capacity):
                    piece = ids[at:at + capacity]
                    row.append(i)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
            numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *numbers],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece; ``lengths`` must descend.

    A piece of n tokens costs n + ``quadratic`` * n². Open sequences are kept
    by the room they have left, so the cheapest one with enough room is found
    without looking at those that are too full. A new sequence is opened when
    none has room.
    """
    n_open = math.ceil(int(lengths.sum()) / capacity)
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    by_room[capacity] = [(0.0, i) for i in range(n_open)]
    least = np.full(capacity + 1, np.inf)
    least[capacity] = 0.0 if n_open else np.inf
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        room = n + int(least[n:].argmin())
        if least[room] == np.inf:
            room, cost, chosen = capacity, 0.0, n_open
            n_open += 1
        else:
            cost, chosen = heapq.heappop(by_room[room])
            least[room] = by_room[room][0][0] if by_room[room] else np.inf
        sequence[i], offset[i] = chosen, capacity - room
        left = room - n
        heapq.heappush(by_room[left], (cost + n + quadratic * n * n, chosen))
        least[left] = by_room[left][0][0]
        least[0] = np.inf
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0,
                   quadratic: float = 1 / 1024, tokenizer: str | None = None,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Every id lies in exactly one piece, and the pieces of a sequence follow
    each other without gaps from offset 0.
    """
    # The row number deals out pieces that are alike in everything else.
    pieces = materialize(document_pieces(docs, capacity, end_id, tokenizer)
                         .withColumn("row", F.monotonically_increasing_id()))
    size = pieces.agg(F.sum("length").alias("tokens"), F.count(F.lit(1)).alias("pieces")).first()
    n_groups = max(1, math.ceil((size["tokens"] or 0) / group_tokens),
                   math.ceil(size["pieces"] / GROUP_PIECES))
    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "row"), F.lit(n_groups))
    grouped = pieces.withColumn("g", dealt).drop("row")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sequence, offset = assign(group["length"].to_numpy(), capacity, quadratic)
        # Groups share no sequence, so each numbers its own after its group's number.
        return group.assign(sequence_id=group["g"].to_numpy() * (1 << 32) + sequence,
                            offset=offset).drop(columns="g")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("row").schema)
    return grouped.groupBy("g").applyInPandas(pack, f"{schema}, sequence_id long, offset long")
