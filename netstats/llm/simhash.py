"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint takes each of its 64 bits from the majority of the hashes of the
text's word shingles. Fingerprints link when at most ``radius`` bits differ.
To find the links, each fingerprint enters 2^(radius+1) - 1 tables, and each
table ignores a fixed set of bits. The sets are built from a code such that any
``radius`` bits are ignored together by some table (Pagh's covering scheme), so
linked fingerprints always meet. Only distinct fingerprints are compared, and
never pair by pair: inside a table, two of them link when changing one ignored
bit in one or both leads to the same value, so each sends out its few changed
values, and equal values connect their senders.

Nulls and odd rows: a null or blank text has fingerprint zero, which links like
any other. A null ``doc_id`` never names a component that has other ids.
Repeated rows share a fingerprint and so a component; ``drop_near_duplicates``
leaves one row of each component, even where ids repeat or are null. Extra
columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.llm.chosen_rows import keep_chosen, text_key
from netstats.operators.components import propagate_min
from netstats.operators.iterate import materialize

BITS = 64
HASH_SEED = 42
RADIUS = 2  # the link search below changes one bit on either side, so it covers two


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of a whole text as an unsigned integer.

    Words are runs of characters other than space and the control characters
    tab to carriage return, with A-Z in lower case. A text of fewer words than
    a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - size + 1
    counts = np.zeros(BITS, np.int64)
    spans = zip(starts[:n].tolist(), ends[size - 1:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", n)
    for at in range(0, n, 255):
        # One byte per bit, added eight at a time: 255 rows cannot overflow a byte.
        rows = np.unpackbits(hashes[at:at + 255].view(np.uint8)).view("<u8").reshape(-1, 8)
        counts += rows.sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, text_key, fp)``: each document's fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(value.as_py(), shingle) for value in batch.column(2)]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signed)],
                                             ["doc_id", "text_key", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(
        run, f"doc_id {id_type}, text_key long, fp long")


def ignored_bits(radius: int = RADIUS) -> list[list[int]]:
    """The bits that each table ignores.

    Every bit has a non-zero code of ``radius`` + 1 binary digits, and table v
    ignores the bits whose code has an even number of ones in common with v.
    ``radius`` codes never span all digits, so some v is even with all of them.
    """
    n_tables = 2 ** (radius + 1) - 1
    return [[bit for bit in range(BITS) if ((bit % n_tables + 1) & v).bit_count() % 2 == 0]
            for v in range(1, n_tables + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``(src, dst)`` between distinct fingerprints ``fp`` that connects those within two bits.

    Instead of every pair, each set of fingerprints that reach one value is
    linked to its smallest member, which leaves the same components.
    """
    tables = ignored_bits()
    keys = F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(
            F.lit(_signed(((1 << BITS) - 1) ^ sum(1 << b for b in bits)))).alias("key"))
        for t, bits in enumerate(tables)])
    entries = distinct.select("fp", F.inline(keys))
    crowded = (entries.groupBy("t", "key").agg(F.min("fp").alias("a"), F.max("fp").alias("b"))
               .where("a <> b").select("t", "key"))
    changes = F.array(*[F.array(*[F.lit(m).cast("long") for m in [0, *(_signed(1 << b) for b in bits)]])
                        for bits in tables])
    reached = (entries.join(crowded, ["t", "key"])
               .select("fp", F.explode(changes[F.col("t")]).alias("change"))
               .select("fp", F.col("fp").bitwiseXOR(F.col("change")).alias("value")).distinct())
    hubs = (reached.groupBy("value").agg(F.min("fp").alias("hub"), F.max("fp").alias("other"))
            .where("hub <> other").select("value", "hub"))
    return (reached.join(hubs, "value").where("fp <> hub")
            .select(F.col("fp").alias("src"), F.col("hub").alias("dst")).distinct())


def _components(docs: DataFrame, shingle: int) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and the row ``first`` that names its component."""
    table = materialize(fingerprints(docs, shingle))
    # Nulls sort first in a struct, so a flag puts a null id last.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = table.groupBy("fp").agg(F.min(order).alias("first"))
    links = materialize(fingerprint_links(distinct.select("fp")))
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = propagate_min(both.select(F.col("src").alias("id")).distinct(), both, [])
    named = (distinct.join(labels.withColumnRenamed("id", "fp"), "fp", "left")
             .select("fp", "first", F.coalesce("label", "fp").alias("label")))
    components = named.groupBy("label").agg(F.min("first").alias("first"))
    return table.join(named.select("fp", "label").join(components, "label").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest ``doc_id`` that links lead to, for every row."""
    return _components(docs, shingle).select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` for each component, the one with the smallest id, with all its columns."""
    first = F.col("first")
    stays = F.col("doc_id").eqNullSafe(first["doc_id"]) & (F.col("text_key") == first["text_key"])
    return keep_chosen(docs, _components(docs, shingle).select("doc_id", "text_key", stays.alias("stays")))
