"""Common phrases (collocations) of each language, with exact counts over all texts.

Texts are read in shards of bounded size, each with an index of its words that
counts every phrase in it (``phrase_index``); counts are then summed across
shards. Most phrases are rare, and listing them all would move many times the
text. So a first pass sums only hashes of the phrases, in packed form. Hashes
common enough are kept in a bitmap of fixed size, and the second pass lists
phrases that appear in it. A hash that is there by chance costs some work but
changes no result, since the second pass counts exactly.

A long text may continue in the next shard. The last words of the first shard
are then repeated in the second, and phrases within them are subtracted once.

Nulls and odd rows: a null text is empty, and a null language counts as
``und``. Repeated rows count each time. Extra columns are ignored. An empty
table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netstats.llm.phrase_index import PhraseIndex
from netstats.operators.iterate import materialize

LONGEST = 4  # words in a phrase
SHARD_WORDS = 1 << 18  # words indexed at once
SLICE_BYTES = 1 << 19  # text split into words at once
HASH_BITS = 32  # of a phrase; shorter hashes are summed faster, longer ones collide less
FILTER_BITS = 26  # the bitmap of common hashes has two to this power of bits: 8 MB
RANGE_BITS = 12  # hashes are summed in two to this power of ranges
HELD_HASHES = 1 << 21  # hashes that a task gathers before it sums them

BREAK = b"\xff"  # never part of UTF-8
_BETWEEN_WORDS = re.compile(rb"[\t-\r ]")
_BYTES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t" + bytes(range(65, 91)),
                         BREAK * 10 + b" " + bytes(range(97, 123)))


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, in bounded lists, with ``BREAK`` where no phrase goes on."""
    start = 0
    while start < len(text):
        gap = _BETWEEN_WORDS.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].translate(_BYTES).replace(BREAK, b" " + BREAK + b" ").split()
        start = end


class Shard:
    """Words gathered from documents, by language, until there are enough for an index."""

    def __init__(self) -> None:
        self.words: dict[str, list[bytes]] = {}
        self.size = 0

    def add(self, lang: str, words: list[bytes]) -> None:
        self.words.setdefault(lang, []).extend(words)
        self.size += len(words)

    def numbered(self) -> tuple[np.ndarray, list[str], list[bytes]]:
        """The shard as one row of numbers, and each number's language and word; 0 is a break."""
        rows, langs, names = [], [""], [BREAK]
        for lang, words in self.words.items():
            coded = pa.array(words, pa.binary()).dictionary_encode()
            known = coded.dictionary.to_pylist()
            number = np.arange(len(names), len(names) + len(known))
            if BREAK in known:
                number[known.index(BREAK)] = 0
            rows += [number[coded.indices.to_numpy()], np.zeros(1, np.int64)]
            langs += [lang] * len(known)
            names += known
        self.words.clear()  # an index needs the memory
        return np.concatenate(rows), langs, names


def _shards(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[Shard, int]]:
    """Shards of the documents in ``(lang, text)`` batches, each with the sign of its counts.

    Where a shard ends inside a text, the next one starts with its last words,
    and a shard of just these words is to be subtracted.
    """
    shard = Shard()
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            lang = lang.as_py()
            for words in split_words(text.as_py()):
                shard.add(lang, words)
                if shard.size >= SHARD_WORDS:
                    last = shard.words[lang][1 - depth:]
                    yield shard, 1
                    shard = Shard()
                    shard.add(lang, last)
                    yield shard, -1
                    shard = Shard()
                    shard.add(lang, last)
            shard.add(lang, [BREAK])
    if shard.size:
        yield shard, 1


def _phrase_hashes(of_word: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each row of word numbers, from the hashes of its words in their order."""
    mixed = of_word[words[:, 0]]
    for column in words.T[1:]:
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15) + of_word[column]) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _word_hashes(langs: list[str], names: list[bytes]) -> np.ndarray:
    """A hash of each word and its language, the same in every shard."""
    hashes = [0]
    for lang, group in groupby(zip(langs[1:], names[1:], strict=True), key=lambda x: x[0]):
        seed = xxhash.xxh64_intdigest(lang)
        hashes += [xxhash.xxh64_intdigest(word, seed) for _, word in group]
    return np.array(hashes, np.uint64)


def _planes(numbers: np.ndarray) -> bytes:
    """Integers with all their lowest bytes first: mostly small ones then compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_counts(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted distinct hashes and their counts, a row for each range of hashes: gaps, then counts."""
    part = hashes >> (HASH_BITS - RANGE_BITS)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    inside = hashes & ((1 << (HASH_BITS - RANGE_BITS)) - 1)
    spans = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(hashes)], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts].astype(np.int32)),
         pa.array([_planes(np.diff(inside[s], prepend=0).astype(np.uint32)) for s in spans], pa.binary()),
         pa.array([_planes(counts[s]) for s in spans], pa.binary())], ["part", "gaps", "counts"])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes and the sums of their counts."""
    hashes, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    distinct, at = np.unique(hashes, return_inverse=True)
    # The sums stay far below 2^53, so they are exact as floating-point numbers.
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of all phrases, summed over as many shards as fit."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for shard, sign in _shards(batches, LONGEST):
        row, langs, names = shard.numbered()
        of_word = _word_hashes(langs, names)
        for level in PhraseIndex(row, LONGEST).enumerate(LONGEST):
            found = _phrase_hashes(of_word, level.words) >> np.uint64(64 - HASH_BITS)
            parts.append((found.astype(np.int64), sign * level.count))
        if sum(len(hashes) for hashes, _ in parts) >= HELD_HASHES:
            parts = [_summed(parts)]
            if len(parts[0][0]) >= HELD_HASHES // 2:
                yield _packed_counts(*parts.pop())
    if any(len(hashes) for hashes, _ in parts):
        yield _packed_counts(*_summed(parts))


def common_hashes(texts: DataFrame, min_count: int, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of the phrases in ``texts (lang, text)`` that occur ``min_count`` times.

    Its size is fixed, so it can go to every task whatever the collection's size.
    """
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in the order of their ranges, so one range is summed at a time.
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, group in groupby(rows, key=lambda row: row[0]):
            sums = np.zeros(1 << (HASH_BITS - RANGE_BITS), np.int64)
            for _, gaps, counts in group:
                sums[np.cumsum(_from_planes(gaps, np.uint32), dtype=np.int64)] += _from_planes(counts, np.int64)
            slots = (sums >= min_count).reshape(1 << (bits - RANGE_BITS), -1).any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(slots, bitorder="little").tobytes()])],
                ["part", "bits"])

    found = (texts.mapInArrow(_hashed_counts, "part int, gaps binary, counts binary")
             .repartition("part").sortWithinPartitions("part").mapInArrow(common, "part int, bits binary"))
    bitmap = np.zeros((1 << RANGE_BITS, 1 << (bits - RANGE_BITS - 3)), np.uint8)
    for row in found.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def count_phrases(texts: DataFrame, bitmap: np.ndarray, bits: int = FILTER_BITS) -> DataFrame:
    """``(key, n)`` per shard, for phrases that are in ``bitmap``.

    The key is a language, a tab and a phrase, which holds no tab itself. One more
    row per language and shard, with an empty phrase, counts all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def known(hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        return (shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, sign in _shards(batches, LONGEST):
            totals = {lang: len(words) - words.count(BREAK) for lang, words in shard.words.items()}
            row, langs, names = shard.numbered()
            hashes = _word_hashes(langs, names)
            common = known(hashes)
            # A phrase has no rare word, so rare words only separate phrases here.
            levels = PhraseIndex(np.where(common[row], row, 0), LONGEST).enumerate(
                LONGEST, lambda words: known(_phrase_hashes(hashes, words)))
            yield _rows(pa.array([lang + "\t" for lang in totals], pa.string()),
                        np.array(list(totals.values()), np.int64) * sign)
            langs = pa.array([lang.encode() + b"\t" for lang in langs], pa.binary())
            names = pa.array(names, pa.binary())
            for level in levels:
                words = [names.take(pa.array(column)) for column in level.words.T]
                phrase = pc.binary_join_element_wise(*words, b" ")
                lang = langs.take(pa.array(level.words[:, 0]))
                yield _rows(pc.binary_join_element_wise(lang, phrase, b"").cast(pa.string()), level.count * sign)

    return texts.mapInArrow(run, "key string, n long")


def _rows(keys: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys, pa.array(counts)], ["key", "n"])


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase of 2 to 4 words that occurs ``a`` times, at least ``min_count``, is
    cut into two parts that occur ``l`` and ``r`` times; its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest. A phrase
    is left out if a longer one that contains it has at least ``covered`` percent
    of its occurrences. ``n`` counts all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = F.split("phrase", " ", -1)
    summed = count_phrases(texts, common_hashes(texts, min_count)).groupBy("key").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\t", -1)
    counted = materialize(summed.where((F.col("n") >= min_count) | F.col("key").endswith("\t")).select(
        F.col("key").substr(F.lit(1), F.length("key") - F.length(phrase) - 1).alias("lang"),
        phrase.alias("phrase"), "n").withColumn("length", F.size(words)))
    phrases = counted.where("phrase <> ''")
    totals = counted.where("phrase = ''").select("lang", "n")

    # Each phrase asks for the counts of its parts. A longer phrase with most of
    # the occurrences implies one that is longer by a single word, so it is
    # enough that each phrase reports itself to the two phrases one word shorter.
    cuts = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cut = phrases.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), cuts)
    k = F.col("k")

    def part(side: str, start: Column | int, size: Column) -> Column:
        return F.struct(F.lit(side).alias("side"),
                        F.array_join(F.slice(words, start, size), " ").alias("part"))

    asked = cut.select("lang", "phrase", "length", "a", "k", F.inline(F.array(
        part("l", 1, k), part("r", k + 1, F.col("length") - k))))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("length").alias("part_length"),
                           F.col("n").alias("part_n"))
    answered = materialize(asked.join(parts, ["lang", "part"]))

    exact = "decimal(20,0)"  # products of counts can pass 64 bits
    per_cut = answered.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == "l", F.col("part_n"))).alias("l"),
        F.max(F.when(F.col("side") == "r", F.col("part_n"))).alias("r"))
    score = F.expr(f"CAST(a AS {exact}) * 2000000 DIV (l + r)")
    scored = (per_cut.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")))
    inside = (answered.where((F.col("part_length") == F.col("length") - 1) & (F.col("part_length") > 1))
              .where(F.col("a").cast(exact) * 100 >= F.col("part_n").cast(exact) * covered)
              .select("lang", F.col("part").alias("phrase")).distinct())
    by_rank = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(by_rank).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
