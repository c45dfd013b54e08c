"""Very long white space and conversations, copyright headers, and the whole pipeline, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from netstats.llm import chat, chunk_encoding, licences, packing
from netstats.llm.licence_texts import KNOWN_LICENCES
from netstats.llm.tokens import encode, load_encoding, tokenizer_path


@pytest.mark.parametrize("space", [" ", "\n", "\t \n"])
def test_long_white_space_is_encoded_like_any_other(space):
    tokenizer, encoding = Tokenizer.from_file(tokenizer_path()), load_encoding(tokenizer_path())
    for length, after in [(3_000_000, "word"), (200_000, ""), (200_000, "<|endoftext|> x"), (70_000, "\x1cx")]:
        text = "a word" + (space * length)[:length] + after
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(encoding, text).tolist() == expected
        assert chunk_encoding.ChunkEncoder(encoding).encode(text).tolist() == expected


def test_long_white_space_is_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, capacity=1024).collect()
    assert sum(p["length"] for p in pieces) == pieces[0]["doc_tokens"]


HEADERS = ["Copyright Max Muster", "Copyright Joyent, Inc. and other contributors.", "(c) Copyright 2016 Max",
           "Copyright: 2016 Max", "Copyright, 2016, Max", "Copyright [2016] Max", "Copyright (c) 2016 Max"]


def test_licences_below_any_usual_header(spark):
    known = dict(KNOWN_LICENCES)
    body = known["MIT"]
    rows = [(i, f"{header}\n\n{body}") for i, header in enumerate(HEADERS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.scan_licences(docs, licences.known_licences(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {i: "MIT" for i in range(len(HEADERS))}


def test_sentences_about_copyright_stay(spark):
    lines = ["Copyright Treaty adopted in 1996", "copyright notice, this list", "COPYRIGHT HOLDERS AND OTHERS",
             "Copyright and Similar Rights means"]
    df = spark.createDataFrame([(line,) for line in lines], "text string")
    kept = [r[0] for r in df.select(licences.canonical(F.col("text"))).collect()]
    assert all(len(text) > 20 for text in kept)


def test_a_conversation_of_many_turns(spark):
    turns = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("text ["), "id").alias("text"))
    done = chat.format_conversations(turns)
    back = done.select(chat.read_turns(F.col("formatted")).alias("t"), chat.learned_text(F.col("segments"))).first()
    expected = [("user" if i % 3 == 0 else "assistant", f"text [{i}") for i in range(20_000)]
    assert [tuple(t) for t in back[0]] == expected
    assert back[1] == "".join(text for role, text in expected if role == "assistant")


def prose(rng, n):
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    # "grobian" and "schuft" are made-up insults that mark toxic texts here.
    rng = random.Random(4)
    clean = [prose(rng, 80) for _ in range(60)]
    toxic = [" ".join(w if i % 4 else rng.choice(["grobian", "schuft"]) for i, w in enumerate(
        prose(rng, 60).split())) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(clean + toxic)]
    rows += [(200, clean[0]), (201, clean[1].replace(" ", "  ")), (202, clean[2].upper()), (203, None), (204, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(100)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & set(range(60, 100))
    assert len(ids & {203, 204}) <= 1 and ids - {203, 204, 0, 1, 2, 200, 201, 202} == set(range(3, 60))
    assert [len(ids & pair) for pair in ({0, 200}, {1, 201}, {2, 202})] == [1, 1, 1]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == ids
    nothing = docs.where("false")
    assert [stage(spark, nothing, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES] == [0] * 4
