"""Repeated passages, periodic runs and vector codes against plain versions, on made-up rows with nulls, repeats and ties."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from storecast.llm import periodic_runs, substring_dedup, vector_codes

WORDS = "red blue green gold iron salt wind rain stone river".split()
SCHEMA = "doc_id long, text string, deduplicated int, row string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passages_in_context(seed=4):
    """Texts that share passages of 30 to 60 words in different places, with single words changed in some copies."""
    rng, out = random.Random(seed), []
    shared = [[rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n)] for n in (30, 34, 35, 36, 60, 60)]
    for _ in range(150):
        words = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(rng.randrange(60))]
        for passage in rng.sample(shared, rng.randrange(4)):
            passage = list(passage)
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        out.append(rng.choice([" ", "\n", "\t "]).join(words))
    return [*out, out[0], out[1] + " more", None, "", " \n", "salt " * 500, "salt", " ".join(WORDS * 12)]


def without_repeats(texts, window=35):
    seen = Counter(tuple(w[i : i + window]) for w in map(words_of, texts) for i in range(len(w) - window + 1))
    for words in map(words_of, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("repeated_rows", [0, 3])
def test_words_of_repeated_windows_are_removed(spark, repeated_rows):
    texts = passages_in_context()
    ids = [*range(len(texts) - 1), None]
    rows = [*zip(ids, texts)] + [*zip(ids, texts)][:repeated_rows]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(7)
    got = substring_dedup.without_repeats(docs)
    assert got.columns == ["doc_id", "text", "row", "deduplicated"]
    want = [(i, *r) for (i, _), r in zip(rows, without_repeats([t for _, t in rows]))]
    assert sorted(((r.doc_id, *r.deduplicated) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_texts_under_one_id_are_cut_on_their_own(spark):
    rng = random.Random(2)
    first, second = (" ".join(str(rng.random()) for _ in range(80)) for _ in range(2))
    docs = spark.createDataFrame([(1, first), (1, second), (2, first)], "doc_id long, text string")
    kept = Counter((r.doc_id, r.deduplicated.text) for r in substring_dedup.without_repeats(docs).collect())
    assert kept == {(1, ""): 1, (1, second): 1, (2, ""): 1}


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(24, 3 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((start, length, p) for (start, length), p in found.items())


def periodic_texts(seed=6):
    rng, out = random.Random(seed), []
    for n in [0, 1, 23, 24, 25, 71, 72, 200, 300] * 12:
        words = [rng.choice(WORDS[: rng.choice([1, 2, 10])]) for _ in range(n)]
        if n:
            start = rng.randrange(n)
            period = 1 + (n - start) // rng.randrange(3, 11)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        out.append(" ".join(words))
    return [*out, out[-1], None, " \n ", "salt\n" * 30_000]


def test_runs_and_collapsed_texts(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    digests = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_digests(docs).collect()}
    assert len(digests) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words, runs = words_of(text), plain_runs(words_of(text))
        gone = {k for start, length, p in runs for k in range(start + p, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        ratio = 1000 * best[1] // best[2] if runs else None
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert digests[i] == (len(runs), *best, ratio, sha(lines), sha(kept)), text
    assert digests[len(texts) - 1] == (1, 0, 30_000, 1, 30_000_000, sha("0,30000,1\n"), sha("salt"))


def test_other_columns_pass_the_run_search(spark):
    docs = spark.createDataFrame([(None, "a b " * 20, 1, "x")], SCHEMA)
    row = periodic_runs.with_periodic_runs(docs, "row").first()
    assert row.deduplicated == 1 and row.row.text == "a b" and row.row.n_words == 40


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by measuring every distance in every round."""
    kept = [(i, [math.floor(4096 * x) for x in e]) for i, e in rows if e and all(x is not None and math.isfinite(x) for x in e)]
    kept.sort(key=lambda r: (r[0] is None, r))
    vectors = np.array([e for _, e in kept]).reshape(len(kept), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((vectors[:, :, None] - books) ** 2).sum(axis=-1)
        chosen = distances.argmin(axis=-1)
        for p in range(parts):
            for e in range(books.shape[1]):
                members = vectors[chosen[:, p] == e, p]
                if len(members) and turn < rounds:
                    books[p, e] = members.sum(axis=0) // len(members)
    codes = [(i, c.tolist(), int(d)) for (i, _), c, d in zip(kept, chosen, distances.min(axis=-1).sum(axis=-1))]
    return codes, books


@pytest.mark.parametrize("n", [3, 700])
def test_codes_match_those_of_all_distances(spark, n):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.1 * (i % 4)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n, None), (n + 1, []), (n + 2, [None] * 16), (n + 3, [math.nan] * 16), (n + 4, [math.inf] * 16)]
    rows += [(n + 5, rows[1][1]), rows[2]]
    docs = spark.createDataFrame([(i, e, i % 3, "x") for i, e in rows], "vec_id long, embedding array<float>, label int, code string")
    coded, books = vector_codes.encode_vectors(docs.repartition(6))
    want, want_books = plain_codes(rows)
    assert sorted((r.vec_id, r.entry, r.error) for r in coded.collect()) == sorted(want)
    assert (books == want_books).all()


def test_most_bounds_hold_without_measuring():
    rng = np.random.default_rng(1)
    vectors = np.rint(rng.choice([-5000, 0, 5000], (4000, 8, 1)) + rng.normal(size=(4000, 8, 8)) * 100).astype(np.int64)
    start = vectors[:3].transpose(1, 0, 2)
    known, _ = vector_codes.assign(vectors, start[None], None)
    _, measured = vector_codes.assign(vectors, np.stack([start, start + 10]), known)
    assert measured < 0.5 * 4000 * 8


def test_vectors_of_different_lengths_fail(spark):
    docs = spark.createDataFrame([(1, [1.0] * 16, 0), (2, [1.0] * 8, 0)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="16 components"):
        vector_codes.encode_vectors(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.without_repeats(docs).count() == 0
    assert periodic_runs.run_digests(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode_vectors(vectors)[0].count() == 0
