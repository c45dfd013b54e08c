"""Exact duplicates by recipes of content-defined chunks.

Each text, without its white space, is cut into content-defined chunks. A
chunk's identifier is a short digest that is then verified: all chunks are
brought together once, copies merged where they are read, and no two different
chunks may share an identifier. If two do, the run repeats with identifiers
twice as long. From then on equal texts are exactly those with equal recipes
(ordered identifier lists), so only recipes are grouped and joined, never the
documents themselves.

Nulls and odd rows: a null text counts as empty; empty texts equal each other.
A null ``doc_id`` is an ordinary value that sorts after all others. Rows that
repeat both id and text all count in ``group_size`` and share one decision;
``drop_exact_duplicates`` leaves one of them. It tells rows apart by id and text,
so an id that several texts share loses none of them. Extra columns are ignored.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.llm.chunks import split_chunks
from netstats.llm.chosen_rows import keep_chosen, text_key
from netstats.operators.iterate import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _chunks(text: str | None) -> tuple[bytes, list[bytes]]:
    data = (text or "").encode().translate(None, WHITE_SPACE)
    return data, split_chunks(data)


def _digest(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=id_bytes).digest()


def recipes(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """``(doc_id, text_key, n_chars, text_sha256, recipe)``: each text as its list of chunk identifiers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_chars, hashes, lists = [], [], []
            for value in batch.column(2):
                text = value.as_py()
                data, parts = _chunks(text)
                n_chars.append(len(text or ""))
                hashes.append(hashlib.sha256(data).hexdigest())
                lists.append(b"".join(_digest(p, id_bytes) for p in parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_chars, pa.int64()), pa.array(hashes, pa.string()),
                 pa.array(lists, pa.binary())],
                ["doc_id", "text_key", "n_chars", "text_sha256", "recipe"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(
        run, f"doc_id {id_type}, text_key long, n_chars long, text_sha256 string, recipe binary")


def shared_identifiers(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Identifiers that stand for more than one chunk text; none when all are verified."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                parts = _chunks(value.as_py())[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(p, id_bytes) for p in parts], pa.binary()),
                     pa.array(parts, pa.binary())], ["chunk_id", "chunk"])

    distinct = docs.select("text").mapInArrow(run, "chunk_id binary, chunk binary").distinct()
    return distinct.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def _decided(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Every row of ``docs`` with the row ``first`` that stays of its group, if it has copies."""
    while not shared_identifiers(docs, id_bytes).isEmpty():
        id_bytes *= 2
    table = materialize(recipes(docs, id_bytes))
    # Nulls sort first in a struct, so a flag puts a null id last.
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                     F.col("doc_id"), F.col("text_key"))
    groups = materialize(table.groupBy("recipe").agg(F.min(order).alias("first"),
                                                     F.count(F.lit(1)).alias("size")).where("size > 1"))
    # Written groups are joined afresh, so Spark can split a recipe that very many rows share.
    return table.join(groups, "recipe", "left")


def exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they match after deleting white space (space and the
    control characters tab to carriage return). Of equal texts the one with
    the most characters stays, ties to the smallest ``doc_id``.
    """
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _decided(docs, id_bytes).select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each set of equal texts, with all its columns."""
    first = F.col("first")
    stays = (F.col("doc_id").eqNullSafe(first["doc_id"]) & (F.col("text_key") == first["text_key"]))
    return keep_chosen(docs, _decided(docs).where("size > 1").select("doc_id", "text_key", stays.alias("stays")))
