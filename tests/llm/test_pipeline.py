"""The corpus pipeline on made-up documents, one kind per stage."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from storecast.llm import byte_bpe, packing, secret_scan

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnprst") + str(rng.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Documents by id as each stage leaves them, and what the last one returns."""
    rng = random.Random(8)
    clean = {i: prose(rng, 120) for i in range(30)}
    passage = prose(rng, 70)
    docs = clean | {
        100: "too short",
        101: None,
        102: "",
        200: prose(rng, 60) + "\n" + passage,
        201: prose(rng, 60) + "\n" + passage,
        202: clean[3],
        300: prose(rng, 150),
        # A password made up for this test, plain and in base64.
        400: prose(rng, 60) + " password=hunter2222 " + base64.b64encode(b"my password = hunter3333 ok").decode(),
    }
    words = docs[300].split()
    words[45] = words[90] = words[135] = "changed"  # no 50 words in a row are left alike
    docs[301] = " ".join(words)
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None, len(t or "")) for i, t in docs.items()] + [(5, clean[5], "en", None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    now, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, folder).cache()
        out[name] = now if name == "packing" else {r.doc_id: r.text for r in now.collect()}
    return docs, out, corpus_pipeline.run(spark, folder)


def test_each_stage_removes_its_kind_and_keeps_clean_documents(stages):
    docs, out, _ = stages
    assert set(docs) - set(out["quality rules"]) == {100, 101, 102}
    lines = out["line dedup"]
    assert set(out["quality rules"]) - set(lines) == {202}
    assert lines[200] == docs[200] and len(lines[201].split()) == 60
    assert len({300, 301} & set(out["near duplicates"])) == 1
    redacted = out["secret scan"][400]
    assert "hunter" not in redacted and docs[400][-20:] not in redacted and redacted.count("[secret]") == 2
    assert all(out["secret scan"][i] == docs[i] for i in range(30))


def test_packed_tokens_give_back_the_texts(stages):
    _, out, packed = stages
    decoder = tiktoken.Encoding(
        "t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.rank_table(byte_bpe.read_ranks(RANKS)), special_tokens={}
    )
    texts, sequences = {}, {}
    for r in packed.collect():
        texts.setdefault(r.doc_id, {})[r.start] = r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    got = {i: decoder.decode([t for _, ids in sorted(p.items()) for t in ids][:-1]) for i, p in texts.items()}
    assert got == out["secret scan"]
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS


def test_texts_with_very_long_runs_of_blanks_are_packed(spark):
    texts = {1: " " * 2_000_000, 2: "\n" * 1_500_000 + "end", 3: "a<|endoftext|> b " * 7000, 4: None}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    tokenizer = packing.Tokenizer.from_file(str(Path(RANKS).with_suffix(".json")))
    tokenizer.encode_special_tokens = True
    total = {r[0]: r[1] for r in packing.pack_documents(docs, RANKS).groupBy("doc_id").sum("length").collect()}
    assert total == {i: len(tokenizer.encode(t or "").ids) + 1 for i, t in texts.items()}


def test_both_tokenizers_agree_at_the_length_where_they_change():
    encode = packing.encoder_of(byte_bpe.read_ranks(RANKS), Path(RANKS).with_suffix(".json").read_text())
    text = ("It's 12 o'clock,  \n\n日本 naïve <|endoftext|>\t" * 4000)[: packing.LONG_TEXT]
    assert encode(text)[:-5] == encode(text[:-1])[: len(encode(text)) - 5]


def test_alternating_layers_are_scanned_once_each():
    text = "password = hunter4444"  # made up for this test
    for _ in range(25):
        text = "%41 " + (base64.b64encode(text.encode()).decode() if len(text) < 40_000 else text)
    base, spans, complete = secret_scan.scan_text(text)
    assert complete and not base and spans
