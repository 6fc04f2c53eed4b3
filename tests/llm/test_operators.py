"""The corpus operators against plain Python versions, on small made-up texts with nulls, repeats and empty rows."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from storecast.llm import byte_bpe, jaccard_join, line_dedup, merkle, packing, quality_rules, rule_ensemble, sharding, warc

WORDS = "red blue green gold iron salt wind rain stone river cloud field night winter summer paper".split()
SCHEMA = "doc_id long, text string, n long, key string"


def texts(n=120, seed=3):
    """Texts of random words; some are copies, some near copies, some share a long passage."""
    rng, out = random.Random(seed), []
    passage = "\n".join(" ".join(rng.choices(WORDS, k=30)) for _ in range(3))
    for i in range(n):
        lines = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 25))) for _ in range(rng.randrange(1, 9))]
        if i % 10 == 1:
            out.append(out[-1])
        elif i % 10 == 2:
            words = out[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
        else:
            out.append("\n".join(lines[:2] + [passage] * (i % 7 == 0) + lines[2:]))
    return [*out, None, "", " \n ", "Short. One", "ß日本 é\x0b#x&", "salt " * 3000]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, t, 1, "k") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def by_id():
    return {i: t or "" for i, t in enumerate(texts())}


def rank_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.encode_round_trip(none, rank_file("byte_bpe_50k.tiktoken")).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert merkle.fingerprint_documents(none).count() == 0
    assert quality_rules.document_quality(none).count() == 0
    assert line_dedup.without_repeated_passages(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, rank_file("byte_bpe_50k.tiktoken")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rule_ensemble.score_documents(none, labels).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages, scratch).count() == 0


def test_tokens_match_the_reference_tokenizer(corpus, by_id):
    file = rank_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.rank_table(byte_bpe.read_ranks(file))
    plain = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_round_trip(corpus, file).collect():
        ids = plain.encode_ordinary(by_id[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest()


def test_prefix_tables_after_appends_and_edits():
    encoder = byte_bpe.encoder_of(byte_bpe.read_ranks(rank_file("byte_bpe_50k.tiktoken")))
    rng = random.Random(5)
    for _ in range(60):
        data = "".join(rng.choices(["the", "ing", " a", "é", "日本", "er"], k=120)).encode()
        table = byte_bpe.PrefixTable(encoder.table, data[:50])
        table.append(data[50:])
        start = rng.randrange(len(data))
        stop = min(len(data), start + rng.randrange(5))
        table.replace(start, stop, b"new")
        assert table.last == byte_bpe.PrefixTable(encoder.table, data[:start] + b"new" + data[stop:]).last


def test_shards_are_even_and_slots_gapless(corpus, by_id):
    placed = sharding.shard_documents(corpus.where("doc_id < 120"), 6).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 120 and len(sizes) == 6
    assert sizes.max() - sizes.min() <= 2 * placed["size"].max()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_a_text_with_very_many_copies_is_spread(spark):
    rows = spark.range(600).selectExpr("id as doc_id", "if(id < 400, 'same text', concat('text ', id)) as text")
    counts = Counter(r.shard for r in sharding.shard_documents(rows, 6).collect())
    assert max(counts.values()) - min(counts.values()) <= 20


def test_fingerprints_compare_with_the_next_document(corpus, by_id):
    rows = {r.doc_id: r for r in merkle.fingerprint_documents(corpus).collect()}
    ids = sorted(by_id, reverse=True)
    for i, doc_id in enumerate(ids):
        text, following = by_id[doc_id], by_id[ids[(i + 1) % len(ids)]]
        k = len(text) // 3
        edited = text[: len(text) - k] + following[:k]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[doc_id].near_next == 1) == (text == following)
        assert 0 <= rows[doc_id].near_edited <= 1


def test_edits_are_located():
    old, new = ("\n".join(f"Line {i} has words. And more." for i in range(20)) for _ in range(2))
    new = new.replace("Line 7", "Row 7")
    assert merkle.edited_paragraphs(merkle.Tree(old).fingerprint(), merkle.Tree(new).fingerprint()) == [7]


@pytest.mark.parametrize("end", ["", ". ", "\n"])
def test_texts_with_an_edited_last_third_stay_alike(end):
    rng = random.Random(4)
    for unit in (lambda: rng.choice(WORDS) + " ", lambda: chr(rng.randrange(0x4E00, 0x9000)), lambda: "salt "):
        kept, old, new = ("".join(unit() for _ in range(n)) for n in (40, 20, 20))
        prints = [merkle.Tree(kept + rest).fingerprint() for rest in (old, end + new + "More")]
        assert 0.4 < merkle.likeness(*prints) < 1


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "x y", "b\r\n\r\nc")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_round_trip(pages, scratch).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    assert [got[i].payload_bytes for i in (1, 2, 3, 5)] == [9, 9, 0, 6] and all(r.verified for r in got.values())


def test_quality_measurements(corpus, by_id):
    for r in quality_rules.document_quality(corpus).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", by_id[r.doc_id])
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_policy_ablation_counts_from_bits(corpus):
    ledger = quality_rules.quality_ledger(corpus)
    rows = {r.rule: r for r in quality_rules.policy_ablation(ledger, quality_rules.BASE_RULES).collect()}
    assert rows["too_few_words"].n_failed >= rows["too_few_words"].n_failed_alone > 0


def without_repeats(by_id, width=50):
    """The words that stay when every run of ``width`` words seen before is deleted."""
    seen, kept = set(), {}
    for i, text in sorted(by_id.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        cut = set()
        for k in range(len(words) - width + 1):
            run = tuple(words[k : k + width])
            if run in seen:
                cut.update(range(k, k + width))
            seen.add(run)
        kept[i] = [w for k, w in enumerate(words) if k not in cut]
    return kept


def test_repeated_passages_keep_their_first_copy(spark):
    rng = random.Random(8)
    passages = [rng.choices(WORDS, k=k) for k in (49, 50, 51, 90, 400)]
    by_id = {0: "", 1: " \n ", 2: "Short. One", 3: "salt " * 3000, 4: "ß日本 é\x0b#x& " * 40}
    for i in range(10, 90):  # passages that start and end inside lines, some twice in a text
        words = [f"own{i}"]
        for passage in rng.choices(passages, k=rng.randrange(4)):
            words += [*passage, *(f"own{rng.random()}" for _ in range(rng.randrange(1, 30)))]
        by_id[i] = by_id[i - 1] if i % 9 == 2 else "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words)
    rows = [(i, t, 1, "k") for i, t in by_id.items()]
    docs = line_dedup.without_repeated_passages(spark.createDataFrame([*rows, (999, None, 1, "k")], SCHEMA).repartition(5))
    assert docs.columns == SCHEMA.replace(",", "").split()[::2]
    kept, expected = {r.doc_id: r.text for r in docs.collect()}, without_repeats(by_id)
    assert kept.pop(999) is None and len(kept) == len(by_id)
    for i, text in kept.items():
        assert text.split() == [w for word in expected[i] for w in word.split()]
        if len(expected[i]) == len(by_id[i].split()):
            assert text == by_id[i]


def test_passages_are_found_whatever_else_has_parts_of_them(spark):
    rng, by_id = random.Random(9), {}
    for group in range(12):  # near copies with scattered edits
        base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        for i in range(6):
            by_id[10 * group + i] = " ".join(w if rng.random() > 0.03 else f"new{rng.random()}" for w in base)
    for i in range(200, 300, 2):  # a text that quotes a passage before it repeats the whole
        passage = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        by_id[i] = " ".join(["own", *passage, "end"])
        by_id[i + 1] = " ".join([*passage[20:45], "says", "the", "text", *passage, "too"])
        by_id[i - 200 + 1000] = " ".join(["again", *passage])
    docs = spark.createDataFrame(list(by_id.items()), "doc_id long, text string").repartition(4)
    kept = {r.doc_id: r.text.split() for r in line_dedup.without_repeated_passages(docs).collect()}
    assert kept == without_repeats(by_id)


def all_pairs(by_id, percent):
    """Set size and smallest linked id of every text, comparing all pairs."""
    sets = {}
    for i, text in by_id.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(corpus, by_id):
    expected = all_pairs(by_id, 80)
    assert len({group for _, group in expected.values()}) < len(expected) - 10
    rows = jaccard_join.near_duplicates(corpus, 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_near_duplicates_with_short_ids(spark):
    base = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"own{i}"])) for i in range(8)], "doc_id int, text string")
    assert {r.component_id for r in jaccard_join.near_duplicates(docs, 4, 85).collect()} == {0}


def test_edited_copies_of_one_text_keep_every_link(spark):
    rng = random.Random(11)
    base, by_id = [f"w{rng.randrange(10**6)}" for _ in range(150)], {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(1, 9)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(3)] = [f"new{rng.randrange(60)}"]
        by_id[i] = " ".join(words)
    expected = all_pairs(by_id, 85)
    assert 1 < len({group for _, group in expected.values()}) < 150
    docs = spark.createDataFrame(list(by_id.items()), "doc_id long, text string").repartition(4)
    rows = jaccard_join.near_duplicates(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_packing_is_dense_and_lossless(corpus):
    packed = packing.pack_documents(corpus, rank_file("byte_bpe_50k.tiktoken"), 256).toPandas()
    assert packed["length"].max() <= 256 and packed["doc_id"].nunique() == corpus.count()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(rows["length"])
        assert list(rows["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= 256
    assert packed["sequence_id"].nunique() <= packing.lower_bound(packed["length"].to_numpy(), 256) + 1


def test_uncertified_groups_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 100)
    pieces = spark.range(1000).selectExpr("id as doc_id", "1 + pmod(hash(id), 60) as length")
    packed = packing.pack_pieces(pieces, 100).toPandas()
    assert len(packed) == 1000 and packed.groupby("sequence_id")["length"].sum().max() <= 100
    # Each of the ten groups may end with one sequence that is not full.
    assert packed["sequence_id"].nunique() <= packing.lower_bound(packed["length"].to_numpy(), 100) + 10


def test_rules_learn_quality_on_held_out_documents(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS, k=40)) + (" ###" * 9 if i % 3 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(800)], "doc_id long, quality int")
    scored = rule_ensemble.score_documents(docs, labels).where("held_out").collect()
    assert len(scored) > 100 and all(r.predicted == (r.doc_id % 3 != 0) for r in scored)
