"""Skew-safe ordering helpers, sketches, identity links and the name model on made-up rows."""

import random

from pyspark.sql import functions as F

from profileflow.operators import identity as I
from profileflow.operators import names as N
from profileflow.operators.ordering import (first_per_key, max_before_in_group, previous_in_group,
                                            top_k_per_group)
from profileflow.operators.sketches import frequent_items


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows; the rest spread over 20 keys.
    return [("hot" if rnd.random() < 0.34 else f"k{rnd.randrange(20)}", i, rnd.randrange(1000),
             rnd.choice(["a", "b", None])) for i in range(n)]


def test_previous_in_group_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, t long, v string")
    out = previous_in_group(df, ["g"], ["t", "o"], ["v", "o"], bucket=F.floor(F.col("t") / 50))
    got = {r.o: (r.has_prev, r.prev_v, r.prev_o) for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        prev = None
        for r in seq:
            want[r[1]] = (prev is not None, prev[3] if prev else None, prev[1] if prev else None)
            prev = r
    assert got == want


def test_max_before_in_group_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, t long, v string")
    out = max_before_in_group(df, ["g"], "o", "t", block=F.floor(F.col("o") / 37))
    got = {r.o: r.max_before for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        best = None
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            want[r[1]] = best
            best = r[2] if best is None else max(best, r[2])
    assert got == want


def test_first_per_key_and_top_k(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, t long, v string")
    first = {r.g: r.o for r in first_per_key(df, ["g"], ["t", "o"], ["v"]).collect()}
    for g, o in first.items():
        assert o == min((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))[1]
    counts = df.groupBy("g", "v").count()
    top = top_k_per_group(counts, ["v"], [F.col("count").desc(), F.col("g").asc()], 3,
                          salt=F.col("g"), salt_buckets=4)
    got = {(r.v, r.rank): r.g for r in top.collect()}
    for v in {r[3] for r in rows}:
        c = {}
        for r in rows:
            if r[3] == v:
                c[r[0]] = c.get(r[0], 0) + 1
        order = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for i, (g, _) in enumerate(order):
            assert got[(v, i + 1)] == g


def test_frequent_items_error_bound(spark, tmp_path):
    rnd = random.Random(3)
    items = [str(int(rnd.paretovariate(1.2))) for _ in range(5000)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in items], "x string").repartition(4)
    capacity = 20
    est = {r.item: (r.n_estimate, r.n_total) for r in frequent_items(df, "x", str(tmp_path / "fi"),
                                                                   capacity).collect()}
    true = {}
    for x in items:
        if x is not None:
            true[x] = true.get(x, 0) + 1
    n = sum(true.values())
    assert all(t == n for _, t in est.values())
    for x, c in true.items():
        e = est.get(x, (0, n))[0]
        assert c - n / (capacity + 1) <= e <= c


def test_identity_chains(spark, tmp_path):
    # Made-up contact details: a-b share an e-mail (case and spaces differ), b-c a phone,
    # c-d a username; e has an empty phone and f a null e-mail, which never link.
    rows = [("a", " Ann@X.org", "1", "ua"), ("b", "ann@x.org ", "2", "ub"),
            ("b", None, "3", None), ("c", "c@x", "3", "uc"), ("d", "d@x", "4", "uc"),
            ("e", "e@x", "", "ue"), ("f", None, "", "uf"), ("g", "g@x", "9", "ug")]
    df = spark.createDataFrame(rows, "id string, email string, phone string, username string")
    got = {r.id: (r.cluster_id, r.cluster_size)
           for r in I.clusters(df, str(tmp_path / "cc")).collect()}
    assert got == {i: ("a", 4) for i in "abcd"}


def test_name_model_learns_suffixes(spark):
    # Made-up names whose endings carry the label.
    rows = [(f"id{i}", n + s, g) for i, (n, s, g) in enumerate(
        [(p, "ette", "female") for p in ("An", "Bri", "Col", "Dan")] * 3
        + [(p, "ard", "male") for p in ("Ber", "Ed", "Fr", "Ger")] * 3)]
    df = spark.createDataFrame(rows, "id string, first_name string, gender string")
    model = N.train(df)
    targets = spark.createDataFrame([("t1", "Zette"), ("t2", "Ward"), ("t3", None)],
                                    "id string, first_name string")
    got = {r.id: r.predicted_gender for r in N.predict(model, targets).collect()}
    assert got == {"t1": "female", "t2": "male"}


def test_widths_count_code_points(spark):
    from profileflow.operators.keys import enforce_key
    from profileflow.schemas import STORED_SCHEMA
    # Made-up rows: 250 and 251 three-byte characters, and an id one character too long.
    rows = [("a", "é" * 250), ("b", "漢" * 251), ("c" * 2251, "x"), (None, "y")]
    base = {c: None for c in STORED_SCHEMA.names}
    data = [({**base, "id": i, "address": a}, n) for n, (i, a) in enumerate(rows)]
    df = spark.createDataFrame([tuple(d[c] for c in STORED_SCHEMA.names) + (n,)
                                for d, n in data], STORED_SCHEMA.simpleString()[7:-1] + ",n int")
    stored = spark.createDataFrame([], "id string")
    kept, refused = enforce_key(df, stored, ["n"], ["n"])
    assert [r.id for r in kept.collect()] == ["a"]
    assert sorted((r.n, r.reason) for r in refused.collect()) == [
        (1, "too_wide:address"), (2, "id_too_wide"), (3, "null_id")]
