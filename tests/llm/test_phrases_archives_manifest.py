"""Common phrases, web archives and the manifest against plain versions, over small made-up rows."""

import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netstats.llm import merkle, phrases, queries, warc
from netstats.llm.phrase_index import PhraseIndex
from netstats.llm.zip_members import read_range, stored_members

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RNG = np.random.default_rng(11)
WORDS = ["red", "Red", "blue", "É", "deep", "sea", "salt", "x.y", " ", "wind,", "\tup"]


def some_text(n):
    return " ".join(RNG.choice(WORDS, n, p=np.arange(11, 0, -1) / 66))


DOCS = [(i, "a" if i % 3 else None, lang, None if i == 5 else 7, text) for i, (lang, text) in enumerate([
    ("en", some_text(3000)), ("en", some_text(200)), (None, some_text(900)), ("und", some_text(100)),
    ("fr", None), ("fr", ""), ("fr", "one"), ("en", "sea\nsalt. SEA salt " * 40), ("en", "again " * 50),
    ("de", "q" * 20_000), *[("en", "deep blue sea")] * 3])]
DOC_FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, DOC_FIELDS).withColumn("phrase", F.lit("clash")) \
        .withColumn("i", F.lit(0)).repartition(3).cache()


def phrase_counts(rows):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    return counts, total


def plain_collocations(rows, min_count, top):
    all_counts, total = phrase_counts(rows)
    result = set()
    for lang, counts in all_counts.items():
        common = {p: n for p, n in counts.items() if len(p) > 1 and n >= min_count}
        inside = {q[i:j] for q, n in common.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * n >= 80 * counts[q[i:j]]}
        ranked = []
        for p in common.keys() - inside:
            score, k = min((2_000_000 * common[p] // (counts[p[:k]] + counts[p[k:]]), k)
                           for k in range(1, len(p)))
            ranked.append((-score, -common[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return result


@pytest.mark.parametrize(("min_count", "top"), [(30, 2000), (2, 40)])
def test_collocations_equal_a_plain_count(docs, min_count, top):
    found = phrases.collocations(docs, min_count, top)
    expected = plain_collocations([(row[2], row[4]) for row in DOCS], min_count, top)
    assert len(expected) > 10
    assert {tuple(row) for row in found.collect()} == expected


def test_counts_stay_right_where_texts_are_cut_into_shards(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 50)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 40)
    rows = [(row[2] or "und", (row[4] or "").encode()) for row in DOCS]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["lang", "text"])
    found, n_shards = Counter(), 0
    for shard, sign in phrases._shards(iter([batch]), 4):
        n_shards += 1
        row, langs, names = shard.numbered()
        for level in PhraseIndex(row, 4).enumerate(4):
            for words, n in zip(level.words.tolist(), level.count.tolist(), strict=True):
                found[langs[words[0]], tuple(names[w].decode() for w in words)] += sign * n
    expected = {(lang, p): n for lang, counts in phrase_counts(rows_as_text(rows))[0].items()
                for p, n in counts.items()}
    assert n_shards > 50
    assert {k: n for k, n in found.items() if n} == expected


def test_common_hashes_add_up_over_tasks_and_partial_sums(spark, monkeypatch):
    rows = [("en", (f"often w{i} " * (1 + i % 3)).encode()) for i in range(300)]
    texts = spark.createDataFrame(rows, "lang string, text binary").repartition(4)
    bitmap = phrases.common_hashes(texts, 300)
    assert bitmap.nbytes == 1 << (phrases.FILTER_BITS - 3)
    slot = int(phrases._word_hashes(["", "en"], [b"", b"often"])[1]) >> (64 - phrases.FILTER_BITS)
    assert bitmap[slot >> 3] >> (slot & 7) & 1
    assert np.bitwise_count(bitmap).sum() == 1  # "often" alone is common

    # The same sums, passed on in many small parts.
    monkeypatch.setattr(phrases, "SHARD_WORDS", 50)
    monkeypatch.setattr(phrases, "HELD_HASHES", 20)
    parts = [row for batch in phrases._hashed_counts(iter([pa.RecordBatch.from_pylist(
        [{"lang": lang, "text": text} for lang, text in rows])])) for row in batch.to_pylist()]
    inner = phrases.HASH_BITS - phrases.RANGE_BITS
    sums = Counter()
    for row in parts:
        gaps = phrases._from_planes(row["gaps"], np.uint32)
        for low, n in zip(np.cumsum(gaps), phrases._from_planes(row["counts"], np.int64), strict=True):
            sums[(row["part"] << inner) + int(low)] += int(n)
    # A text of n words has n + 1 - k phrases of k words.
    sizes = [len(text.split()) for _, text in rows]
    n_words = sum(sizes)
    assert sum(sums.values()) == sum(max(n + 1 - k, 0) for n in sizes for k in range(1, 5))
    assert max(sums.values()) == n_words // 2


def rows_as_text(rows):
    return [(lang, text.decode()) for lang, text in rows]


def test_phrases_of_an_empty_table(docs):
    assert phrases.collocations(docs.where("false")).collect() == []


LONG = "<p>" + "é" * 60 + "</p>"
PAGES = [(4, "http://a/x y", LONG), (2, "http://a/é\r\nb", LONG), (None, None, LONG), (7, "u", LONG + "!"),
         (8, "u", "short"), (9, "u", "short"), (10, "u", None), (11, "u", ""), (7, "u", LONG + "!"),
         (None, "u", LONG + "?"), (12, "u", "x" * 3_000_000)]


def test_archives_return_every_page(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string") \
        .withColumn("digest", F.lit("clash")).repartition(2)
    archives = warc.write_archives(pages, f"file://{tmp_path}")
    assert archives.agg(F.sum("records")).first()[0] == len(PAGES)
    found = sorted(map(tuple, warc.read_archives(archives).collect()), key=str)
    expected = []
    for page_id, url, html in PAGES:
        content = (html or "").encode()
        refers_to = 2 if html == LONG and page_id != 2 else None
        expected.append((page_id, warc.safe_url(url), "response" if refers_to is None else "revisit", refers_to,
                         len(content), hashlib.sha256(content).hexdigest(),
                         bytearray(content) if refers_to is None else None))
    assert found == sorted(expected, key=str)
    assert {row["payload"] for row in warc.read_archives(archives, payloads=False).collect()} == {None}
    assert warc.read_archives(warc.write_archives(pages.where("false"), f"file://{tmp_path}")).collect() == []


def test_full_packages_are_followed_by_new_ones(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PACKAGE_RECORDS", 4)
    rows = iter([(i, "u", b"text", "00", None) for i in range(9)])
    sizes = []
    while package := warc._write_package(rows, str(tmp_path), "2020-01-01T00:00:00Z"):
        with zipfile.ZipFile(package[0]) as z:
            assert z.testzip() is None
        sizes.append(package[2])
    assert sizes == [4, 4, 1]


def test_damaged_content_is_noticed():
    data = zlib.decompress(warc._record(1, "u", b"text", hashlib.sha256(b"text").hexdigest(), None, "d"), wbits=31)
    assert warc.parse_record(data)[0] == 1
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(data.replace(b"\r\n\r\ntext", b"\r\n\r\ntexT"))


@pytest.mark.parametrize("limit", [None, 3])
def test_members_are_found_in_place(monkeypatch, limit):
    if limit:  # makes every size and offset above the limit a ZIP64 number
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("a/é", b"first one")
        z.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        z.writestr("b", b"second")
        z.comment = b"a comment with PK\x05\x06 in it"
    members = stored_members(file, len(file.getvalue()))
    assert {name: read_range(file, *place) for name, place in members.items()} == {
        "a/é": b"first one", "b": b"second"}


def test_more_members_than_the_plain_directory_can_count():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for i in range(65_600):
            z.writestr(str(i), b"")
    assert len(stored_members(file, len(file.getvalue()))) == 65_600


def test_a_file_that_is_no_package():
    with pytest.raises(ValueError, match="no end record"):
        stored_members(io.BytesIO(b"x" * 100), 100)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                    for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(nodes):
    """The root over ``nodes`` and, for each, the nodes left and right of its ancestors."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            run = nodes[start:start + 16]
            for at in range(len(run)):
                for i in members[start + at]:
                    paths[i].append((run[:at], run[at + 1:]))
        members = [sum(members[s:s + 16], []) for s in runs]
        nodes = [digest(*nodes[s:s + 16]) for s in runs]
    return nodes[0], paths


def plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    grouped = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    trees = [plain_tree([plain_leaf(*r) for r in group]) for group in grouped]
    root, above = plain_tree([tree[0] for tree in trees])
    result = set()
    for group, (subroot, paths), top in zip(grouped, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            text = row[4]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = text.translate(LOWER)
            folded = plain_leaf(*row[:4], text)
            for left, right in path + top:
                folded = digest(*left, folded, *right)
            proof = digest(*[node for sides in path + top for side in sides for node in side])
            result.add((row[0], plain_leaf(*row), subroot, root, proof, folded, folded == root))
    return result


@pytest.mark.parametrize("n_sources", [1, 40])
def test_manifest_equals_a_plain_tree(spark, tmp_path, n_sources):
    # The first source has more rows than one block of proofs holds.
    many = [(i, None if i % 50 == 1 else f"s{i % n_sources if i % 4 == 0 else 0}", "en", i, f"Text {i}")
            for i in range(100, 6500)]
    spark.createDataFrame(DOCS + many, DOC_FIELDS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(DOCS) + len(many)
    assert {tuple(row) for row in found} == plain_manifest(DOCS + many)


def test_manifest_of_odd_tables(spark, docs):
    assert merkle.manifest(docs.where("false")).collect() == []
    alone = merkle.manifest(docs.where("doc_id = 3")).first()
    assert alone["root"] == alone["subroot"] == alone["leaf"] and alone["proof_sha256"] == digest()
    repeated = docs.where("doc_id < 3").unionByName(docs.where("doc_id < 3")).withColumn(
        "doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    rows = merkle.manifest(repeated).collect()
    assert len(rows) == 6 and all(row["verified"] for row in rows)
    assert not any(row["verified"] for row in merkle.manifest(repeated, claimed=F.lit("else")).collect())


def test_missing_nodes_are_no_more_than_proofs_need():
    assert merkle.missing_nodes(np.arange(16), 20) == [(1, 1)]
    assert merkle.missing_nodes(np.array([0, 17]), 18) == [(0, i) for i in range(1, 17)]
    assert merkle.missing_nodes(np.array([0]), 1) == []
