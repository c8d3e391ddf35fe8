"""The text-corpus operators against plain-Python versions, on rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from profileflow.llm import (fingerprints, language, licenses, line_frequency, mixing, packing, personal_data,
                             simhash)

SPACE = r"[ \t-\r]+"
SCHEMA = "doc_id bigint, text string, source string, row string, size int, hash int"


def split_words(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, blanks, repeated rows, long and short texts, clashing column names."""
    rnd = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma", "d#lta", "été", "zeta.", "eta", "5", "MIT", "License", "cc", "by"]
    texts = [None, "", " \n\t ", "one", "two words", "\x0b a\x0cb\r\nc ", "a b " * 40, "same line\n" * 9,
             "x " * 5000, "under the GNU General Public License, version 3", "Licensed under CC-BY 4.0"]
    texts += [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 120))) for _ in range(80)]
    out = [(i, t, rnd.choice(["s1", "s2", "hot", "hot", None]), "r", 1, 2) for i, t in enumerate(texts)]
    return [*out, out[20], out[20], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics(docs, rows):
    got = docs.select("text", line_frequency.text_statistics(F.col("text")).alias("s")).collect()
    assert len(got) == len(rows)
    for text, s in got:
        words, whole = split_words(text), text or ""
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in whole.split("\n") if split_words(x)]
        assert tuple(s) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", whole)),
                            len(lines) - len(set(lines)), len(repeated))


def test_common_lines_are_removed_and_depleted_documents_marked(spark, tmp_path, empty):
    """Made-up hosts: a menu on every page of one host, one page with nothing else."""
    rows = [(i, f"Menu {i}\nown text number {i * 'x'} of this page only", "a") for i in range(40)]
    rows += [(100, "menu 7", "a"), (101, "Menu 1\nwords", "b"), (102, None, "a")]
    rows += [(200 + i, "copied page", "a") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    limits = line_frequency.LineLimits(min_documents=10)
    got = {r["doc_id"]: r for r in line_frequency.judge_documents(docs, str(tmp_path), limits).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["n_common_lines"] == 1 and not got[i]["depleted"] for i in range(40))
    assert got[100]["depleted"] and not got[101]["depleted"] and not got[102]["depleted"]
    assert got[200]["n_common_lines"] == 0  # exact copies count as one document
    lines = docs.select(F.col("source").alias("host"), F.xxhash64("text").alias("document"),
                        F.explode(F.split("text", "\n")).alias("x")).select(
        "host", line_frequency.line_hash(F.col("x")).alias("line"), "document")
    common = line_frequency.boilerplate_lines(lines, limits)
    left = {r["doc_id"]: r["text"] for r in line_frequency.remove_lines(docs, common, str(tmp_path)).collect()}
    assert left[3] == rows[3][1].split("\n")[1] and left[100] == "" and left[101] == "Menu 1\nwords"
    assert left[102] is None
    assert line_frequency.judge_documents(empty, str(tmp_path)).count() == 0


def test_depleted_documents_of_small_and_large_hosts(spark, tmp_path):
    """Against plain counting. Notices are made up; on the larger host it takes more documents to mark one."""
    rnd, rows = random.Random(8), []
    for host, n in (("small", 300), ("large", 2500), (None, 60)):
        for i in range(n):
            own = " ".join(f"{host}{i}w{k}" for k in range(rnd.randint(1, 12)))
            notices = [f"Notice  {kind} stands on some pages {i}" for kind, share in (("a", 22), ("b", 29), ("c", 33), ("d", 60))
                       if rnd.random() < share / n]
            rows.append((len(rows), "\n".join([own, *notices]), host))
    documents, lines = defaultdict(set), defaultdict(set)
    tidy = lambda line: re.sub("[0-9]+", "0", " ".join(line.lower().split()))
    for _, text, host in rows:
        documents[host].add(text)
        for line in text.split("\n"):
            lines[host, tidy(line)].add(text)
    limit = {host: 20 * max(1, len(texts) / 400) ** 0.25 for host, texts in documents.items()}
    want = set()
    for i, text, host in rows:
        gone = sum(len(x.split()) for x in text.split("\n") if len(lines[host, tidy(x)]) > limit[host])
        if gone > 0.7 * len(text.split()):
            want.add(i)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = line_frequency.judge_documents(docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in got if r["depleted"]} == want
    assert {rows[i][2] for i in want} == {"small", "large", None}


def test_simhash_groups(spark, docs, rows, tmp_path, empty):
    """Every pair of fingerprints is compared here; chains of close ones form a group."""
    import xxhash

    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = split_words(words)
        if not words:
            return 0
        h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    base = rows[40][1]
    more = [(1000 + i, base + " tail" * (i % 3), "x", "", 0, 0) for i in range(30)]
    every = [*rows, *more]
    got = simhash.near_duplicates(docs.union(spark.createDataFrame(more, SCHEMA)), str(tmp_path)).collect()
    prints = {r[0]: fingerprint(r[1]) for r in every}
    group = {i: i for i in prints}
    least = lambda i: -1 if i is None else i
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    known = [g for g in (group[a], group[b]) if g is not None]
                    group[a] = group[b] = min(known)
                    changed = True
    assert sorted(((r["doc_id"], r["fp"] % 2 ** 64, r["component_id"]) for r in got), key=lambda r: least(r[0])) == \
        sorted(((r[0], prints[r[0]], group[r[0]]) for r in every), key=lambda r: least(r[0]))
    kept = simhash.keep_one_per_group(docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == len({group[r[0]] for r in rows})
    assert simhash.near_duplicates(empty, str(tmp_path)).count() == 0


def test_one_document_of_every_group_stays_whatever_its_id(spark, tmp_path):
    """Made-up texts without ids, or with an id that another text has too."""
    rows = [(None, "red green blue"), (None, "seven old ships"), (5, "a quiet river"), (5, "paper and stone"),
            (5, "paper and stone"), (6, "a quiet river")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(made, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted(rows[:4], key=str)


def test_tiles_link_a_dense_group_without_all_pairs():
    import numpy as np
    close = np.array([0, 1, 2, 3, 4, 8, 1 << 40], np.int64)
    a, b = simhash.link_tiles(close, close, 1)
    assert len(a) <= 2 * len(close) and set(a.tolist()) | set(b.tolist()) == set(close.tolist())
    assert set(b.tolist()) == {0}


def test_tiles_link_fingerprints_that_differ_in_the_highest_bit():
    import numpy as np
    one = np.array([0x1234_5678_9ABC_DEF0], np.uint64)
    for others in [(), *((i,) for i in range(63)), *((i, j) for i in range(63) for j in range(i))]:
        other = one ^ np.uint64(sum(1 << b for b in (63, *others)))
        for radius in (1, 2, 3):
            a, _ = simhash.link_tiles(one.view(np.int64), other.view(np.int64), radius)
            assert len(a) == (len(others) < radius), others


def test_mixture(spark, docs, rows, tmp_path, empty):
    plan = mixing.MixPlan(block_words=16)
    sized, pieces = mixing.mix(docs, str(tmp_path / "a"), plan)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[2]] += len(split_words(r[1]))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:
        share = (1.5 * sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        open_ -= full
    target |= {s: share * weight[s] for s in open_}
    info = {r["row"]: r for r in sized.collect()}
    assert len(info) == len(rows)
    taken, by_row = defaultdict(int), defaultdict(int)
    for p in pieces.collect():
        taken[info[p["row"]]["source"]] += p["words"] * p["times"]
        by_row[p["row"]] += p["words"] * p["times"]
    for r in info.values():
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert by_row[r["row"]] <= 2 * r["size"]
    for s in order:
        assert abs(taken[s] - target[s]) <= 48, s
    mixed = mixing.mixed_documents(docs, str(tmp_path / "b"), plan)
    texts = defaultdict(set)
    for r in rows:
        texts[r[0]].add(r[1])
    total = 0
    for r in mixed.collect():
        words = split_words(r["text"])
        total += len(words)
        assert set(words) <= set(split_words(next(iter(texts[r["doc_id"]]))))
    assert mixed.columns == docs.columns and total == sum(taken.values())
    assert mixing.mix(empty, str(tmp_path / "c"), plan)[1].count() == 0


def test_blocks_of_the_mix_are_not_broadcast(docs, tmp_path):
    _, pieces = mixing.mix(docs, str(tmp_path))
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "[block#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_license_phrases(docs, rows, empty):
    got = licenses.scan(docs).collect()
    assert len(got) == len(rows)
    want = defaultdict(list)
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        spans = [(i, i + len(p.split()) - 1, label) for p, label in licenses.PHRASES.items()
                 for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        want[r[0]].append((len(words), sorted(spans)))
    for r in got:
        assert (r["n_words"], sorted((s["first"], s["last"], s["label"]) for s in r["spans"] if s["phrase"])
                ) in want[r["doc_id"]]
    assert licenses.scan(empty).count() == 0


def test_license_notice_with_a_word_left_out(spark):
    words = licenses.NOTICES["mit-text"].split()
    docs = spark.createDataFrame([(1, "x y " + " ".join(words[:20] + words[21:]) + " z"),
                                  (2, " ".join(words[:12]))], "doc_id bigint, text string")
    got = {r["doc_id"]: r["spans"] for r in licenses.scan(docs).collect()}
    assert [(s["label"], s["first"], s["last"]) for s in got[1]] == [("mit-text", 2, len(words))]
    assert got[2] == []


def test_sketches(spark):
    rnd = random.Random(1)
    a = [str(rnd.random()) for _ in range(3000)]
    b = a[:2000] + [str(rnd.random()) for _ in range(1000)]
    df = spark.createDataFrame([(" ".join(a), " ".join(b), "p q", None)], "a string, b string, c string, d string")
    s = {c: fingerprints.sketch(F.col(c), 512) for c in "abcd"}
    r = df.select(
        fingerprints.resemblance(s["a"], s["b"], 512), fingerprints.containment(s["a"], s["b"], 512),
        fingerprints.distinct_shingles(s["a"], 512), F.size(s["c"]), F.size(s["d"]),
        fingerprints.resemblance(s["d"], s["d"], 512), fingerprints.resemblance(s["a"], s["d"], 512)).first()
    assert r[0] == pytest.approx(0.5, abs=0.08) and r[1] == pytest.approx(2 / 3, abs=0.12)
    assert r[2] == pytest.approx(2996, rel=0.15) and r[3:] == (1, 0, 1.0, 0.0)
    parts = spark.createDataFrame([(1, " ".join(a[i:i + 304])) for i in range(0, 3000, 300)], "g int, t string")
    merged = fingerprints.merge_all(parts.select("g", fingerprints.sketch(F.col("t"), 512).alias("s")), ["g"], "s", 512)
    assert merged.first()["s"] == df.select(s["a"]).first()[0]


def test_next_document_in_descending_order(spark, docs, rows, empty):
    ids = spark.createDataFrame([(i * i * 7919 % 10007, str(i)) for i in range(700)], "k bigint, v string")
    got = fingerprints.with_next(ids, "k", {}, 16).collect()
    order = sorted((r["k"] for r in got), reverse=True)
    following = defaultdict(list)
    for x, y in zip(order, order[1:] + order[:1]):
        following[x].append(y)
    assert len(got) == 700 and all(r["next_k"] in following[r["k"]] for r in got)
    assert fingerprints.with_next(docs, "doc_id", {}, 5).count() == len(rows)
    assert fingerprints.with_next(empty, "doc_id", {}, 5).count() == 0


def test_identifiers_found_by_context(spark, docs, rows, tmp_path, empty):
    """All names, numbers and addresses here are made up."""
    texts = [f"Hello, you can reach me at user{i}@mail.example now" for i in range(6)]
    texts += ["please reach me at handle-20481 tonight", "order number of the part 1234567 is fine"]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in
           personal_data.find_personal_data(made, str(tmp_path / "a")).collect()}
    assert got[6] == [(19, 4, 31)] and got[7] == [] and all(len(got[i]) == 1 for i in range(6))
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(made, str(tmp_path / "b")).collect()}
    assert hidden[6] == "please reach me at [ID] tonight" and hidden[7] == texts[7]
    assert personal_data.redact(docs, str(tmp_path / "c")).count() == len(rows)
    assert personal_data.find_personal_data(empty, str(tmp_path / "d")).count() == 0


def test_identifiers_found_by_context_lead_to_further_patterns(spark, tmp_path):
    """All names and addresses here are made up; no address follows the second phrase."""
    texts = [f"you can reach me at user{i}@mail.example now" for i in range(20)]
    texts += [f"you can reach me at handle-2048{i} now" for i in range(3)]
    texts += [f"in games i play as handle-2048{i} mostly" for i in range(3)]
    texts += ["in games i play as wizard-7731 mostly", "order number of part 1234567 is fine"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in
           personal_data.find_personal_data(made, str(tmp_path)).collect()}
    assert got[26] == [(19, 4, 30)] and got[27] == [] and all(len(got[i]) == 1 for i in range(26))


def test_fixed_formats_match_plain_patterns():
    """Strings are random and made up."""
    rnd = random.Random(5)
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             3: r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(4000):
        text = "".join(rnd.choices("12.a@+- (0é9", k=rnd.randint(0, 40)))
        want = [(m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, text)
                if (k != 1 or all(int(x) < 256 for x in m[0].split(".")))
                and (k != 3 or 9 <= len(re.sub(r"\D", "", m[0])) <= 15)]
        assert [f for f in personal_data.fixed_formats(text) if f[1] != 2] == sorted(want), text
    assert personal_data.fixed_formats("pay 4111 1111-1111 1111, not 4111111111111112") == [(4, 2, 23)]


def test_edited_texts_and_their_likeness(spark, tmp_path):
    """Texts of up to 128 shingles, for which sketches are exact."""
    rnd = random.Random(6)
    texts = [None, "", "é", "one two", " ".join(f"w{i}" for i in range(100))]
    texts += [" ".join(rnd.choices("abcdé", k=rnd.randint(1, 60))) for _ in range(40)]
    rows = list(zip(rnd.sample(range(10**6), len(texts)), texts))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def shingles(text):
        w = split_words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    likeness = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half, r = len(text) // 2, got[i]
        edited = text[:len(text) - half] + following[:half]
        own = shingles(text)
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_edited"] == pytest.approx(likeness(own, shingles(edited)))
        assert r["near_next"] == pytest.approx(likeness(own, shingles(following)))
        assert r["kept_in_edited"] == pytest.approx(len(own & shingles(edited)) / len(own) if own else 1.0)
        assert r["n_shingles"] == len(own)


def test_rows_pass_the_stages_whatever_else_they_hold(spark, tmp_path):
    """Columns named like those the operators add, a null id, and ids that pandas would round beside it."""
    odd = ["_id", "_of", "_digest", "_row", "_spans", "row", "id", "digest", "given", "part", "found", "masked",
           "lang_pred", "lang_rejected", "a b.c"]
    texts = ["the cat and the dog went home " * 4, "call +49 30 1234567 or write to me@example.org now", "another text of words"]
    ids = [2**60 + 1, None, 2**60 + 3]
    rows = [(i, t, len(t), "s", "en", *[f"{c}{n}" for c in odd]) for n, (i, t) in enumerate(zip(ids, texts))]
    names = ["doc_id", "text", "n_chars", "source", "lang", *odd]
    types = ["bigint", "string", "bigint", *["string"] * (len(names) - 3)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
    kept = lambda result: sorted((tuple(r) for r in result.collect()), key=str)
    assert kept(language.keep_identified(docs, language.train(docs))) == sorted(rows, key=str)
    assert kept(simhash.keep_one_per_group(docs, str(tmp_path / "a"))) == sorted(rows, key=str)
    masked = "call [PHONE] or write to [EMAIL] now"
    changed = [(*r[:1], masked, len(masked), *r[3:]) if r[0] is None else r for r in rows]
    assert kept(personal_data.redact(docs, str(tmp_path / "b"))) == sorted(changed, key=str)
    mixed = mixing.mixed_documents(docs, str(tmp_path / "c"), mixing.MixPlan(block_words=4))
    assert mixed.columns == names and {tuple(r)[3:] for r in mixed.collect()} == {r[3:] for r in rows}
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert {r["doc_id"] for r in packing.pack(docs, vocabulary, str(tmp_path / "d")).collect()} == set(ids)
