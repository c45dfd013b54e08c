"""Toxicity scores from the most similar labelled documents.

A bounded, balanced sample of labelled documents serves as examples. Every
document is compared with all examples by the cosine of TF-IDF vectors over all
words of the examples, with document frequencies counted over the whole
collection. A word also weighs more the better its presence tells toxic from
clean examples; otherwise ordinary words would drown a few insults. The search
is exact: examples stand in blocks of an inverted index, each word knows its
largest weight in every block where it occurs, and only blocks whose bound could
still reach the nearest examples are read. The nearest examples vote with
weights that fall with distance. Votes become probabilities by a logistic curve
fitted on the examples, each judged by the others.

Nulls and odd rows: a null or empty text, or one that shares no word with the
examples, has no neighbours and gets the share of toxic labels. Labels that are
null do not count; a document labelled twice counts as toxic if any label says
so. Repeated rows get equal scores. Extra columns are ignored. An empty table
gives no rows. Without examples of both kinds every score is the share of toxic
labels, or 0 without any label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_EXAMPLES = 2048  # labelled documents used at most, half of them toxic
EXAMPLE_CHARS = 1 << 16  # labelled documents longer than this are no examples, so the index stays small
NEIGHBOURS = 15
BLOCK = 256  # examples in a block of the index
SOFTENING = 0.05  # added to a distance before its inverse is a vote's weight

# A-Z to lower case; ASCII characters other than letters and digits to spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all ranges, one range after the other."""
    positions = np.repeat(starts - np.cumsum(lengths, dtype=np.int32) + lengths, lengths)
    positions += np.arange(len(positions), dtype=np.int32)
    return positions


@dataclass
class ExampleIndex:
    """TF-IDF vectors of the examples as a block-max inverted index.

    A term has one entry for each block that it occurs in, and an entry has one
    posting for each example there that holds the term.
    """

    terms: dict[bytes, int]
    scale: np.ndarray  # a term's inverse document frequency times how well it tells
    entries: np.ndarray  # (terms + 1): where each term's entries start
    blocks: np.ndarray  # an entry's block
    ceilings: np.ndarray  # an entry's largest weight
    postings: np.ndarray  # (entries + 1): where each entry's postings start
    examples: np.ndarray  # a posting's example
    weights: np.ndarray  # a posting's weight
    toxic: np.ndarray
    ids: np.ndarray
    share: float  # of toxic labels
    curve: tuple[float, float] = field(default=(1.0, 0.0))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and unit-length weights of a text's words among the terms."""
        counts = Counter(words(text))
        at = np.fromiter(map(self.terms.get, counts, repeat(-1)), np.int64, len(counts))
        known = at >= 0
        at, n = at[known], np.fromiter(counts.values(), float, len(counts))[known]
        weight = (1 + np.log(n)) * self.scale[at]
        return at, weight / max(np.linalg.norm(weight), 1e-12)

    def nearest(self, at: np.ndarray, weight: np.ndarray, skip: int = -1,
                k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k most similar examples, leaving out number ``skip``."""
        n_entries = self.entries[at + 1] - self.entries[at]
        found, weight = _ranges(self.entries[at], n_entries), np.repeat(weight, n_entries)
        bounds = np.bincount(self.blocks[found], self.ceilings[found] * weight, -(-len(self.ids) // BLOCK))

        def scored(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keep = wanted[self.blocks[found]]
            start = self.postings[found[keep]]
            n = self.postings[found[keep] + 1] - start
            read = _ranges(start, n)
            cosines = np.bincount(self.examples[read], self.weights[read] * np.repeat(weight[keep], n),
                                  len(self.ids))
            numbers = np.flatnonzero(cosines > 1e-9)
            numbers = numbers[numbers != skip]
            return numbers, cosines[numbers]

        first = np.zeros(len(bounds), bool)
        first[np.argmax(bounds)] = True
        numbers, cosines = scored(first)
        reached = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0.0
        more = scored(~first & (bounds >= reached - 1e-9))
        numbers, cosines = (np.concatenate(x) for x in zip((numbers, cosines), more, strict=True))
        if len(cosines) > k:
            near = cosines >= np.partition(cosines, -k)[-k]
            numbers, cosines = numbers[near], cosines[near]
        best = np.lexsort((numbers, -cosines))[:k]
        return numbers[best], cosines[best]

    def vote(self, numbers: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of toxic, from neighbours weighted by the inverse of their distance."""
        weight = 1 / (1 - np.minimum(cosines, 1) + SOFTENING)
        toxic = self.toxic[numbers]
        return float(np.log((weight[toxic == 1].sum() + 1) / (weight[toxic == 0].sum() + 1)))

    def score(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """Probability that a text is toxic, with the neighbours that say so."""
        at, weight = self.vector(text)
        if not len(at) or not len(self.toxic):
            return self.share, at[:0], weight[:0]
        numbers, cosines = self.nearest(at, weight)
        slope, base = self.curve
        return float(1 / (1 + np.exp(-(slope * self.vote(numbers, cosines) + base)))), numbers, cosines


def _fit_curve(votes: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and base of a logistic curve by Newton's method, the classes weighted to ``share``."""
    weight = np.where(toxic == 1, share / max((toxic == 1).mean(), 1e-9),
                      (1 - share) / max((toxic == 0).mean(), 1e-9))
    x = np.stack([votes, np.ones(len(votes))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - 0.1 * beta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, toxic, text in zip(*batch.columns, strict=True):
            counts = Counter(words(text.as_py()))
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()] * n, pa.int64()), pa.array([toxic.as_py()] * n, pa.int32()),
                 pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                ["doc_id", "toxic", "term", "n"])


def _telling(terms: np.ndarray, toxic: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much the presence of each term differs between toxic and clean examples, against its spread."""
    n, t = np.bincount(terms), np.bincount(terms, toxic)
    return np.abs(t / n_toxic - (n - t) / n_clean) / np.sqrt((n + 1) / (n_toxic + n_clean))


def document_frequencies(docs: DataFrame, terms: list[bytes]) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that contain each term, over all of ``docs``."""
    number = {t: i for i, t in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(number) + 2, np.int64)  # the last two: documents, and words that are no terms
        for batch in batches:
            seen[-2] += batch.num_rows
            for value in batch.column(0):
                found = set(words(value.as_py()))
                seen[np.fromiter(map(number.get, found, repeat(-1)), np.int64, len(found))] += 1
        some = np.flatnonzero(seen[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["i", "n"])

    rows = docs.select("text").mapInArrow(run, "i long, n long").groupBy("i").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(terms) + 1, np.int64)
    totals = rows.toArrow()
    counts[totals["i"].to_numpy()] = totals["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def build_index(docs: DataFrame, labels: DataFrame, n_examples: int = N_EXAMPLES) -> ExampleIndex:
    """Learn from ``labels`` ``(doc_id, toxic)``; only a bounded sample's words reach the driver."""
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    totals = known.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    share = (totals["t"] or 0) / max(totals["n"], 1)
    mixed = F.xxhash64("doc_id")
    sample = [row for kind in (0, 1) for row in
              known.where(F.col("toxic") == kind).orderBy(mixed).limit(n_examples // 2).collect()]
    chosen = docs.sparkSession.createDataFrame(
        [(r["doc_id"], r["toxic"]) for r in sample], "doc_id long, toxic int")
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .where(F.length("text") <= EXAMPLE_CHARS).select("doc_id", "toxic", "text")
             .mapInArrow(_word_counts, "doc_id long, toxic int, term binary, n long")
             .groupBy("doc_id", "toxic", "term").agg(F.max("n").alias("n")).toArrow())
    ids, first, example = np.unique(found["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    toxic = found["toxic"].to_numpy()[first].astype(np.int64)
    if not 0 < toxic.sum() < len(toxic):
        none, no_weight = np.zeros(0, np.int64), np.zeros(0)
        return ExampleIndex({}, no_weight, none, none, no_weight, none, none, no_weight, none, none, share)
    spelled = found["term"].to_pylist()
    terms = {t: i for i, t in enumerate(sorted(set(spelled)))}
    term = np.fromiter(map(terms.__getitem__, spelled), np.int64, len(spelled))
    n_docs, frequency = document_frequencies(docs, list(terms))
    scale = (np.log((1 + n_docs) / (1 + frequency)) + 1) * _telling(
        term, toxic[example], toxic.sum(), len(toxic) - toxic.sum())
    weight = (1 + np.log(found["n"].to_numpy())) * scale[term]
    weight /= np.maximum(np.sqrt(np.bincount(example, weight ** 2)), 1e-12)[example]

    # Examples with the same heaviest word stand together, so that some blocks can be passed over.
    by_weight = np.lexsort((term, -weight, example))
    heaviest = term[by_weight[np.unique(example[by_weight], return_index=True)[1]]]
    order = np.lexsort((ids, heaviest, toxic))
    ids, toxic, example = ids[order], toxic[order], np.argsort(order)[example]
    by_term = np.lexsort((example, term))
    term, example, weight = term[by_term], example[by_term], weight[by_term]
    block = example // BLOCK
    start = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
    weight = weight.astype(np.float32)
    index = ExampleIndex(
        terms, scale, np.searchsorted(term[start], np.arange(len(terms) + 1)).astype(np.int32),
        block[start].astype(np.int32), np.maximum.reduceat(weight, start),
        np.append(start, len(term)).astype(np.int32), example.astype(np.int32), weight, toxic, ids, share)

    by_example = np.argsort(example, kind="stable")
    each = np.split(by_example, np.cumsum(np.bincount(example))[:-1])
    votes = [index.vote(*index.nearest(term[of], weight[of], skip=i)) for i, of in enumerate(each)]
    index.curve = _fit_curve(np.array(votes), toxic, share)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``(doc_id, score, evidence)`` for every document.

    ``evidence`` lists the labelled neighbours as ``(doc_id, cosine, toxic)``, nearest first.
    """
    neighbour = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, lists = [], []
            for value in batch.column(1):
                score, numbers, cosines = index.score(value.as_py())
                scores.append(score)
                lists.append([{"doc_id": d, "cosine": c, "toxic": t} for d, c, t in zip(
                    index.ids[numbers].tolist(), cosines.tolist(), index.toxic[numbers].tolist(),
                    strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(lists, pa.list_(neighbour))],
                ["doc_id", "score", "evidence"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, score double, "
             "evidence array<struct<doc_id: long, cosine: double, toxic: long>>")


def drop_toxic(docs: DataFrame, index: ExampleIndex, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: index.score(text)[0])

    return docs.where(score(F.coalesce("text", F.lit(""))) < threshold)
