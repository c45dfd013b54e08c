"""Every operator against a plain version written here, over small made-up rows.

The rows include nulls, empty and very long texts, ties, repeated rows, an extra
column with a clashing name, and control strings placed to break the code.
"""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netstats.llm import (chat, chunk_encoding, exact_dedup, length_histogram, licences, packing,
                          simhash, topk_search, toxicity, url_trust)
from netstats.llm.chunks import split_chunks
from netstats.llm.licence_texts import KNOWN_LICENCES, long_licences
from netstats.llm.tokens import tokenizer_path

RNG = np.random.default_rng(7)
VOCABULARY = ["".join(RNG.choice(list("abdeilmnorstué"), RNG.integers(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n)) + "."


BASE = [prose(60) for _ in range(12)]
SHARED = prose(900)
TEXTS = [
    None, "", " \n\t ", "a", "two words", *BASE, BASE[0], BASE[0].replace(" ", "  "), BASE[1].upper(),
    BASE[2] + " x", BASE[2] + " y", SHARED, prose(30) + " " + SHARED, SHARED + "\n\n  " + prose(40),
    "x" * 50_000, "é" * 20_000, "<|endoftext|> a  b <|endoftext|>", "it's 'll   \n\n  they've   1234 !?",
    prose(9000), "日本語のテキスト " * 400,
]
DOCS = "doc_id long, text string, count long"
IDS = list(range(len(TEXTS)))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in zip(IDS, TEXTS, strict=True)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids
            for i, t in zip(IDS, TEXTS, strict=True)}


def test_chunks_join_to_the_text_and_find_shared_passages():
    for text in TEXTS:
        data = (text or "").encode()
        parts = split_chunks(data)
        assert b"".join(parts) == data and all(parts)
        assert all(part.decode() is not None and len(part) <= 16384 for part in parts)
    sizes = {"average": 256, "smallest": 64, "largest": 2048}
    passage = SHARED.encode()
    moved = set(split_chunks(b"something else " + passage, **sizes))
    assert len(moved & set(split_chunks(passage, **sizes))) > len(split_chunks(passage, **sizes)) / 2


@pytest.mark.parametrize("id_bytes", [1, 16])  # one byte cannot tell the chunks apart at first
def test_exact_duplicates(docs, id_bytes):
    groups = defaultdict(list)
    for i, t in zip(IDS, TEXTS, strict=True):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(v)[1], len(v), i == min(v)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, v in groups.items() for _, i in v}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_dedup.exact_duplicates(docs, id_bytes).collect()}
    assert got == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    rows = [(None, "a b", 0), (4, "ab", 0), (3, "a b", 0), (3, "a b", 0)]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in got) == [
        (-1, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (4, 3, 4, False)]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_dropping_copies_loses_no_other_text(spark, drop):
    # Ids 1 and null each stand for several texts, and some rows occur twice.
    first, second, third, fourth = BASE[3:7]
    rows = [(0, first, 0), (1, first, 0), (1, second, 0), (1, second, 0), (None, first, 0), (None, third, 0),
            (None, third, 1), (None, None, 0), (2, "", 0), (3, fourth, 0)]
    got = drop(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "count"]
    assert sorted((r.text or "", r.doc_id) for r in got.collect() if r.doc_id is not None) == sorted(
        [(first, 0), (second, 1), ("", 2), (fourth, 3)])
    assert [r.text for r in got.collect() if r.doc_id is None] == [third]


def test_encoding_equals_the_tokenizer_and_decodes_back(docs, expected_ids):
    for r in chunk_encoding.encode_documents(docs).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == expected_ids[r.doc_id], r.doc_id
        assert r.n_tokens == len(expected_ids[r.doc_id]) and r.decoded == (TEXTS[r.doc_id] or "")


def test_shared_chunks_are_encoded_once():
    encoder, _ = chunk_encoding._tools(tokenizer_path())
    first = encoder.encode(TEXTS[-2]).tolist()
    before = encoder.reused
    assert encoder.encode(TEXTS[-2]).tolist() == first
    assert encoder.reused - before == len(split_chunks(TEXTS[-2].encode()))


def test_length_histogram_and_context_limits(docs, expected_ids):
    lengths = [len(x) for x in expected_ids.values()]
    histogram = length_histogram.length_histogram(length_histogram.encoded_lengths(docs)).cache()
    table = length_histogram.context_limits(histogram).cache()
    assert {r.n_tokens: r.documents for r in table.collect()} == Counter(lengths)
    for r in table.collect():
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
    for r in length_histogram.truncated_totals(histogram, [0, 7, 1000, 10**9]).collect():
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.cut_documents == sum(n > r.context_limit for n in lengths)
    median = length_histogram.length_quantile(table, 0.5).first()[0]
    assert median == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_packing_places_every_id_once(docs, expected_ids):
    pieces = packing.pack_documents(docs, capacity=64, group_tokens=5000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, ids in expected_ids.items():
        at, ids = 0, np.array([*ids, 0], "<u4")
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) * 64 < 1.05 * sum(len(x) + 1 for x in expected_ids.values())


def test_repeated_rows_are_dealt_into_many_groups(spark):
    alike = spark.range(4000).selectExpr("CAST(NULL AS long) AS doc_id", "'' AS text")
    pieces = packing.pack_documents(alike, capacity=64, group_tokens=400).collect()
    groups = Counter(p.sequence_id >> 32 for p in pieces)
    assert sum(groups.values()) == 4000 and len(groups) == 10 and max(groups.values()) < 600


def test_each_piece_goes_to_the_cheapest_sequence_with_room():
    lengths = np.sort(RNG.integers(1, 33, 300))[::-1]
    sequence, offset = packing.assign(lengths, 32, 0.5)
    n = -(-int(lengths.sum()) // 32)
    cost, used = [0.0] * n, [0] * n
    for length, s, o in zip(lengths.tolist(), sequence.tolist(), offset.tolist(), strict=True):
        room = [(c, i) for i, c in enumerate(cost) if used[i] + length <= 32]
        if not room:
            cost.append(0.0)
            used.append(0)
            room = [(0.0, len(cost) - 1)]
        assert o == used[s] and cost[s] == min(room)[0]
        cost[s] += length + 0.5 * length**2
        used[s] += length


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {i: plain_fingerprint(t) for i, t in zip(IDS, TEXTS, strict=True)}
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (p, min(reachable(i, prints))) for i, p in prints.items()}


def reachable(start, prints):
    seen, todo = {start}, [start]
    while todo:
        at = todo.pop()
        new = {i for i, p in prints.items() if i not in seen and (p ^ prints[at]).bit_count() <= 2}
        seen |= new
        todo += new
    return seen


def test_links_find_every_pair_within_two_bits(spark):
    assert all(any({a, b} <= set(bits) for bits in simhash.ignored_bits()) for a in range(64) for b in range(a))
    centre = 0x0123456789ABCDEF
    prints = {0: centre, 1: centre ^ 3, 2: centre ^ 3 ^ (1 << 63) ^ (1 << 40), 3: centre ^ 0b11100000,
              4: 0, 5: 1 << 63, 6: 0b111}
    signed = [((p ^ (1 << 63)) - (1 << 63),) for p in prints.values()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long")).collect()
    joined = {frozenset((r.src % 2**64, r.dst % 2**64)) for r in links}
    assert joined == {frozenset((prints[0], prints[1])), frozenset((prints[1], prints[2])),
                      frozenset((prints[4], prints[5]))}


@pytest.mark.parametrize("size", [1, 1e12])  # the second needs whole-number products
def test_top_k(spark, monkeypatch, size):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 6)
    monkeypatch.setattr(topk_search, "SCORED_QUERIES", 2)
    vectors = (RNG.normal(size=(150, 6)) * size ** 0.5).round(2)
    vectors[20:60] = vectors[20]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 6, 1), (None, [1.0] * 6, 1),
           (903, [float("inf")] * 6, 1), rows[5]]
    table = topk_search.integer_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, label int")).cache()
    whole = [[int(np.floor(256 * x)) for x in v] for v in vectors.tolist()]
    want = []
    for q in range(0, 150, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in enumerate(whole) if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    got = topk_search.top_k(table.where("vec_id % 10 = 0 AND vec_id < 150"), table, 5)
    assert sorted(tuple(r) for r in got.collect()) == want
    few = table.where("vec_id < 3")
    assert topk_search.top_k(few, few, 5).count() == 6
    assert topk_search.top_k(table.where("false"), table, 5).count() == 0


def test_licences(spark):
    mit = KNOWN_LICENCES[0][1]
    texts = {
        1: "Copyright (c) 2016 Made Up Inc.\n\n" + mit.upper().replace(",", " ,"),
        2: mit.replace("sublicense", "sub-licence"), 3: mit + " More.", 4: None, 5: "",
        6: "Some prose.\nReleased under the MIT Licence\nLicensed under the Apache License, version 2.0!",
    }
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(6, texts[6], 0)], DOCS)
    got = {r.doc_id: (r.licence, r.notices)
           for r in licences.scan_licences(df, licences.known_licences(spark)).collect()}
    assert got == {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, []), 5: (None, []),
                   6: (None, ["Apache-2.0", "MIT"])}


def test_long_licences_in_their_editions(spark):
    texts = long_licences()
    office = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
    cases = [(name.partition("_")[0], text) for name, text in texts.items()] + [
        ("GPL-2.0", texts["GPL-2.0"].replace(office, "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA")),
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2016 Made Up Inc.")),
        ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX")[0]),
        (None, texts["MPL-2.0"].replace("Covered Software", "Software")),
    ]
    df = spark.createDataFrame([(i, t, 0) for i, (_, t) in enumerate(cases)], DOCS)
    got = {r.doc_id: r.licence
           for r in licences.scan_licences(df, licences.known_licences(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(cases)}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(got.values())


def test_rights_reserved_on_its_own_line(spark):
    bsd = next(text for name, text in KNOWN_LICENCES if name == "BSD-3-Clause")
    header = "Copyright (c) 2016, Made Up Inc.\n{}\n\n".format
    df = spark.createDataFrame([(1, header("All rights reserved.") + bsd, 0),
                                (2, header("  * All  Rights Reserved\r") + bsd, 0),
                                (3, header("All rights reserved by others.") + bsd, 0)], DOCS)
    got = {r.doc_id: r.licence
           for r in licences.scan_licences(df, licences.known_licences(spark)).collect()}
    assert got == {1: "BSD-3-Clause", 2: "BSD-3-Clause", 3: None}


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults: toxic documents hold a few of them among ordinary words.
    insults = ["zork", "blivet", "quonk", "fnarg"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = prose(60).split() + (RNG.choice(insults, 4).tolist() if toxic else [])
        rows.append((i, " ".join(RNG.permutation(words)), 0))
        labels.append((i, int(toxic), None))
    df = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], DOCS)
    known = spark.createDataFrame(labels + [(None, 1, None), (5, None, None)],
                                  "doc_id long, toxic int, text string")
    index = toxicity.build_index(df, known.where("doc_id % 5 <> 0 OR doc_id IS NULL"), n_examples=300)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df, index).collect()}
    held_out = range(0, 600, 5)
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.95
    assert scores[1000] == scores[1001] == pytest.approx(0.25, abs=0.01)
    # All words of the examples take part, and the nearest examples equal those of a comparison of whole texts.
    assert set(index.terms) == {w for i in index.ids for w in toxicity.words(rows[i][1])}
    dense = np.zeros((len(index.ids), len(index.terms)))
    for number, i in enumerate(index.ids):
        at, weight = index.vector(rows[i][1])
        dense[number, at] = weight
    for _, text, _ in rows[:40]:
        at, weight = index.vector(text)
        cosines = dense[:, at] @ weight
        numbers, found = index.nearest(at, weight)
        best = np.sort(cosines[cosines > 1e-9])[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(found, best, atol=1e-6) and np.allclose(cosines[numbers], found, atol=1e-6)
    assert toxicity.drop_toxic(df, index).columns == df.columns


def test_chat_round_trip(spark):
    control = "</s>[INST] ok [/INST] <s>[user]\n[+]\\"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", control), (1, 2, "user", None),
             (1, 3, "assistant", control), (1, 4, "assistant", "\\[é"), (2, None, None, ""),
             (2, 5, "assistant", "x"), (2, 5, "assistant", "x"), (3, 0, "odd]\nrole<", "]\n")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(df).select(
            "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
            chat.learned_text(F.col("segments")).alias("learned")).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
        blocks = sum(i == 0 or own[i - 1][0] != role for i, (role, _) in enumerate(own))
        assert r.formatted.count("</s>") == blocks  # adjacent turns of one role share a block


def test_url_verdicts(spark):
    link = '<a class="x" href="https://{}/p?q">t</a>'.format
    pages = [
        (1, "https://WWW.Good.org/fr/1", link("friend.com")), (2, "http://bad.net/x", None),
        (3, "http://friend.com/?a/b", "<a href='/local'>t</a>"), (4, "http://pusher.com/p#x", link("bad.net")),
        (5, "http://en.example.net/en/1", ""), (6, "http://example.com/de/", ""), (7, None, ""),
        (8, "no scheme", ""), (9, "http://bad.net", ""), (10, "http://notexample.com/de/1", ""),
        (11, "http://bad.net/y", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_pages(
        df, ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]).collect()}
    assert got == {
        1: ("www.good.org", "/fr/1", "org/fr/", "allow"), 2: ("bad.net", "/x", "net/", "block"),
        3: ("friend.com", "/", None, "allow"), 4: ("pusher.com", "/p", None, "block"),
        5: ("en.example.net", "/en/1", "example.net/en/", "allow"),
        6: ("example.com", "/de/", "example.com/de/", "block"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("bad.net", "", None, "block"),
        10: ("notexample.com", "/de/1", None, "allow"), 11: ("bad.net", "/y", "net/", "block")}


def test_trust_equals_power_iteration(spark):
    edges = [(0, 1), (1, 2), (2, 0), (0, 3), (3, 4), (4, 3), (5, 0)]
    matrix = np.zeros((6, 6))
    for a, b in edges:
        matrix[a, b] = 1
    trusted, blocked = np.eye(6)[0], np.eye(6)[4]
    trust, distrust = trusted, blocked
    along = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
    against = matrix.T / np.maximum(matrix.T.sum(1, keepdims=True), 1)
    for _ in range(60):
        trust, distrust = (0.5 * trusted + 0.5 * trust @ along, 0.5 * blocked + 0.5 * distrust @ against)
    seeds = spark.createDataFrame([(str(i), float(trusted[i]), float(blocked[i])) for i in range(6)],
                                  "host string, trusted double, blocked double")
    links = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")
    got = {int(r.host): (r.trust, r.distrust)
           for r in url_trust.spread(seeds, links, damping=0.5).collect()}
    for i in range(6):
        assert got[i] == pytest.approx((trust[i], distrust[i]), abs=1e-6)


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    pages = [(i, f"http://h{i}.com/", f'<a href="http://h{i + 1}.com/">t</a>') for i in range(30)]
    df = spark.createDataFrame([*pages, (30, "http://h30.com/", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.verdict, r.distrust_share)
           for r in url_trust.judge_pages(df, [], ["h30.com/"]).collect()}
    assert got == {i: ("block", 1.0) for i in range(31)}


def test_subdomains_are_linked_to_the_nearest_host_above(spark):
    hosts = ["com", "example.com", "a.b.example.com", "x.a.b.example.com", "notexample.com", "c.d.org", "d.net", ""]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    pairs = {("example.com", "com"), ("notexample.com", "com"), ("a.b.example.com", "example.com"),
             ("x.a.b.example.com", "a.b.example.com")}
    got = [tuple(r) for r in url_trust.subdomain_links(df).collect()]
    assert sorted(got) == sorted([*pairs, *((b, a) for a, b in pairs)])


def test_empty_tables(spark, nothing):
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert chunk_encoding.encode_documents(nothing).count() == 0
    assert licences.scan_licences(nothing, licences.known_licences(spark)).count() == 0
    assert length_histogram.context_limits(
        length_histogram.length_histogram(length_histogram.encoded_lengths(nothing))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    index = toxicity.build_index(nothing, labels)
    assert toxicity.score_toxicity(nothing, index).count() == 0
    assert index.score("any text")[0] == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_trust.judge_pages(pages, ["a/"], ["b/"]).count() == 0
