"""Repeated windows, periodic runs and the dataset manifest against plain-Python versions.

All texts are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from profileflow.llm import manifest, periodic, substrings
from profileflow.llm.wordcodes import word_codes

SCHEMA = "doc_id bigint, text string, source string, part int, key string, found string"


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows():
    """Shared passages, copies, nulls, blanks, a long text, ids beyond 2^53, repeated rows, clashing column names."""
    rnd = random.Random(4)
    vocabulary = ["uno", "Dos", "trés", "\x1cfour", "five5", "a-word-of-over-eight-bytes", "a-word-of-over-eight-bytes2", "."]
    passage = " ".join(f"shared{i}" for i in range(30))
    texts = [None, "", " \n\t", "one", passage, "before " + passage, passage + " behind " + passage, "la " * 3000,
             " ".join(f"shared{i}" for i in range(9, 40)), "x y z " * 5 + "x"]
    for _ in range(60):
        own = rnd.choices(vocabulary, k=rnd.randint(1, 60))
        at = rnd.randint(0, len(own))
        texts.append(" ".join(own[:at] + [passage] * rnd.randint(0, 1) + own[at:]))
    texts += texts[20:30]
    ids = rnd.sample(range(1000), len(texts) - 2) + [2**60 + 1, 2**60 + 3]
    out = [(i, t, rnd.choice(["hot", "hot", "b", "é", None]), 1, "k", "f") for i, t in zip(ids, texts)]
    return [*out, out[4], out[15], (None, passage, None, None, None, None), (None, "nothing " * 3, "b", 1, "k", "f")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_codes_tell_words_apart(rows):
    texts = [(r[1] or "").encode() for r in rows]
    codes, counts = word_codes(texts)
    words = [w for t in texts for w in t.split()]
    assert counts.tolist() == [len(t.split()) for t in texts]
    assert len(set(zip(words, codes.tolist()))) == len(set(words)) == len(set(codes.tolist()))


@pytest.mark.parametrize("part_chars", [1 << 23, 700])
def test_windows_of_earlier_documents_are_removed(docs, rows, monkeypatch, part_chars):
    """In one part and in many, which exchange sketches and windows."""
    monkeypatch.setattr(substrings, "PART_CHARS", part_chars)
    monkeypatch.setattr(substrings.math, "sqrt", lambda _: 0)
    last, width, first = 2**63, 13, {}
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - width + 1):
            window = tuple(w[k:k + width])
            first[window] = min(first.get(window, last), last if i is None else i)
    expected = []
    for i, text, *_ in rows:
        w = words_of(text)
        gone = {k + j for k in range(len(w) - width + 1) for j in range(width)
                if first[tuple(w[k:k + width])] < (last if i is None else i)}
        expected.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    got = [tuple(r) for r in substrings.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[3] > 0 for r in expected) > 20


def brute_runs(w, shortest):
    """``start, end, period`` of all maximal stretches with each period, less those that a smaller one explains."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            begin = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i > begin and i - begin + q >= max(shortest, 2 * q):
                found.setdefault((begin, i + q), q)
            i += i == begin
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    """Few different words, so runs overlap, nest and touch the ends."""
    rnd = random.Random(7)
    for _ in range(400):
        n, kinds = rnd.randint(0, 120), rnd.choice([1, 2, 3, 30])
        w = [rnd.randrange(kinds) for _ in range(n)]
        if n and rnd.random() < 0.6:
            begin = rnd.randrange(n)
            period = rnd.randint(1, max(1, (n - begin) // 2))
            w = [w[i if i < begin else begin + (i - begin) % period] for i in range(n)]
        codes, _ = word_codes([" ".join(map(str, w)).encode()])
        for shortest in (5, 12):
            assert list(map(tuple, periodic.find_runs(codes, n, shortest).tolist())) == brute_runs(w, shortest), w


def test_occurrences_are_exact():
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 2, 400).astype(np.uint64)
    for size, low, high in ((2, 1, 6), (4, 7, 14), (8, 15, 30)):
        blocks = np.arange(0, 300, size)
        got = set(zip(*(a.tolist() for a in periodic.occurrences(values, blocks, size, low, high))))
        assert got == {(b, d) for b in blocks.tolist() for d in range(low, high + 1)
                       if (values[b:b + size] == values[b + d:b + d + size]).all()}


def test_runs_collapse_to_one_period(docs, rows):
    expected = []
    for i, text, *_ in rows:
        w = words_of(text)
        runs = [(0, 3000, 1)] if len(w) == 3000 else brute_runs(w, 12)
        gone = {k for a, b, q in runs for k in range(a + q, b)}
        expected.append((i, len(w), [(a, b - a, q) for a, b, q in runs],
                         b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = [(r["doc_id"], r["n_words"], list(map(tuple, r["runs"])), r["collapsed"])
           for r in periodic.collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of ``nodes`` and the siblings of each on its way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 3)
        for i in starts:
            for k in range(i, min(i + 3, len(nodes))):
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[i:k]), "".join(nodes[k + 1:i + 3])))
        below = [sum(below[i:i + 3], []) for i in starts]
        nodes = [sha(*nodes[i:i + 3]) for i in starts]
    return nodes[0], paths


@pytest.mark.parametrize("copies", [1, 12])
def test_manifest_matches_a_plain_tree(spark, docs, rows, tmp_path, copies):
    """With 12 copies of all rows a group exceeds a block, so several rounds meet."""
    leaves = docs.withColumn("leaf", manifest.leaf_hash(F.col("doc_id"), F.col("text"))).withColumn(
        "path", F.lit("replaced")).crossJoin(spark.range(copies).select(F.lit(0).alias("_row")))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, text, source, *_ in sorted(rows * copies, key=lambda r: (r[0] is not None, r[0], sha(*map(value, r[:2])))):
        groups.setdefault(source, []).append((i, sha(value(i), value(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in groups[s]]) for s in names]
    root, above = tree([t[0] for t in trees])
    expected = [(i, s, leaf, subroot, root, below + up) for s, (subroot, paths), up in zip(names, trees, above)
                for (i, leaf), below in zip(groups[s], paths)]
    result = manifest.prove(leaves, str(tmp_path / str(copies)))
    assert set(docs.columns) < set(result.columns)
    fits = manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")
    other = manifest.fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")
    got = result.select("doc_id", "source", "leaf", "subroot", "root", "path", fits, other,
                        manifest.proof_hash(F.col("path"))).collect()
    assert all(r[6] and not r[7] for r in got)
    assert all(r[8] == sha(*(a + b for a, b in r["path"])) for r in got)
    assert sorted([(*r[:5], list(map(tuple, r["path"]))) for r in got], key=str) == sorted(expected, key=str)


def test_empty_tables_give_no_rows(empty, tmp_path):
    assert substrings.remove_repeats(empty).count() == 0
    assert periodic.collapse_runs(empty).count() == 0
    assert manifest.prove(empty.withColumn("leaf", F.lit("")), str(tmp_path)).count() == 0
