"""Classifiers by held-out accuracy, packing by an exact round trip, audits by planted faults."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from profileflow.llm import language, packing, toxicity, warc


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_language_of_held_out_documents(spark, documents):
    model = language.train(documents.filter(~language.held_out(F.col("doc_id"))))
    found = language.identify(documents.filter(language.held_out(F.col("doc_id"))), model)
    right, rejected = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                   F.avg(F.col("lang_rejected").cast("int"))).first()
    assert right > 0.97 and rejected < 0.01
    odd = spark.createDataFrame([(None,), ("",), ("123 ... 4",), ("the " * 300_000,)], "text string")
    got = language.identify(odd, model).collect()
    assert [r["lang_pred"] for r in got[:3]] == ["und"] * 3 and all(r["lang_rejected"] for r in got[:3])
    assert got[3]["lang_pred"] == "en"
    # A language with a handful of rows among thousands is learned all the same (made-up words).
    rare = spark.createDataFrame([("zuqu xoqo zaqax " * 30, "rare")] * 6, "text string, lang string")
    common = documents.select("text", "lang")
    for _ in range(3):
        common = common.union(common)
    assert language.train(common.union(rare)).predict("xoqo zuqu zaqax zuqu")[0] == "rare"
    untrained = language.train(documents.limit(0))
    assert untrained.predict("some text") == ("und", 0.0)


def test_toxicity_finds_one_insult_and_its_misspelling(spark):
    """Sentences are made up from harmless words; 'grumblefrog' plays the insult."""
    rnd = random.Random(2)
    words = ["river", "stone", "green", "walk", "letter", "cloud", "seven", "paper", "bright", "quiet"]
    text = lambda insult: " ".join(rnd.choices(words, k=60) + insult + rnd.choices(words, k=rnd.randint(5, 300)))
    rows = [(text(["grumblefrog"] if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(800)]
    # A toxic text too long to learn from, as nothing tells where its insult is.
    rows += [(None, 1), ("x", None), ("river " * 9000, 1), ("stone " * 9000, 0)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate([*rows, ("", 1)])], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    fresh = [(text(["grumblefrog"]), 1) for _ in range(50)] + [(text([]), 0) for _ in range(50)]
    right = [(model.score(t) >= toxicity.THRESHOLD) == bool(y) for t, y in fresh]
    assert np.mean(right) > 0.95
    assert model.score(text(["grumbelfrog"])) > model.score(text([]))
    got = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r["toxicity"] < 0.3 for r in got)
    assert model.score("river " * 200_000 + "grumblefrog") >= toxicity.THRESHOLD > model.score("river " * 200_000)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.train(docs, labels.limit(0)).score("grumblefrog") == 0.0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, documents, vocabulary, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    odd = [(-1, None, None), (-2, "", "src1"), (-3, "Don't... \x1c a,b. <|endoftext|> É.", None), (-4, "x " * 9000, "src1")]
    docs = documents.limit(150).select("doc_id", "text", "source").union(
        spark.createDataFrame(odd, "doc_id bigint, text string, source string")).persist()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, vocabulary, str(tmp_path)).collect():
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(pieces[doc["doc_id"]], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    fill = []
    for number in range(len(windows)):
        at = 0
        for offset, length in sorted(windows[number]):
            assert offset == at
            at += length
        fill.append(at)
    assert fill[:-1] == [packing.WINDOW] * (len(fill) - 1) and 0 < fill[-1] <= packing.WINDOW
    assert packing.pack(docs.limit(0), vocabulary, str(tmp_path)).count() == 0


def test_small_sources_without_a_queue_are_interleaved(spark, vocabulary, tmp_path):
    """Made-up documents of 100 sources, source by source; one of the small ones has twice the weight."""
    rows = [(100 * s + i, "word " * (40 if s < 63 else 20), f"s{s:02}") for s in range(100) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").coalesce(2)
    weights = {f"s{s:02}": 2.0 if s < 63 else 1.0 for s in range(100)}
    for name, given in (("a", None), ("b", weights | {"s99": 2.0})):
        pieces = packing.pack(docs, vocabulary, str(tmp_path / name), 1024, given).collect()
        assert sum(p["length"] for p in pieces) == 63 * 40 * 41 + 37 * 40 * 21
        middle, early = max(p["sequence_id"] for p in pieces) / 2, defaultdict(int)
        for p in pieces:
            early[p["doc_id"] // 100] += p["length"] * (p["sequence_id"] < middle)
        for s in range(63, 100):
            part = early[s] / (40 * 21)
            assert part > 0.9 if given and s == 99 else 0.4 < part < 0.6, (s, part)


def test_schedule_is_deficit_round_robin():
    lengths, shares = np.array([700, 150, 3, 147]), np.array([700.0, 150.0, 3.0, 147.0])
    served, taken = [np.zeros(4, int)], np.zeros(4, int)
    for _ in range(1000):  # always serve the queue whose next token is due first
        due = np.where(taken < lengths, (taken + 0.5) / shares, np.inf)
        taken[due.argmin()] += 1
        served.append(taken.copy())
    assert (packing.served(np.arange(1001), lengths, shares) == np.array(served)).all()


def test_audit_finds_planted_faults(spark, tmp_path):
    """Against a full comparison. Records are made up; the second replica is written from damaged ones."""
    records = [(i, "é" * (i % 700)) for i in range(3000)]
    records += [(7, "é" * 7), (8, "other"), (None, "no id"), (None, None), (9, "x" * 300_000)]
    changed = {1234: "changed", 2000: "longer " * 90}
    replica = [(i, changed.get(i, t)) for i, t in records if i not in (11, 2500)] + [(5000, "extra"), (12, "é" * 12)]
    place = lambda rows: warc.place_records(spark.createDataFrame(rows, "record_id bigint, page string").select(
        "record_id", warc.warc_record(F.col("record_id"), F.lit(None), F.col("page")).alias("record")), 3)
    first, second = place(records), place(replica)
    faults = lambda a, b, name: sorted((r["record_id"], r["fault"]) for r in warc.audit(a, b, str(tmp_path / name)).collect())
    assert faults(first, second, "a") == [(11, "missing"), (12, "extra"), (1234, "changed"), (2000, "changed"),
                                          (2500, "missing"), (5000, "extra")]
    one_less = place(records[:11] + records[12:])
    assert faults(first, one_less, "b") == [(11, "missing")]
    assert faults(first, first, "c") == []
    none = first.limit(0)
    assert faults(none, none, "d") == []


def test_texts_encode_as_the_tokenizer_does(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "STEP_CHARS", 20)
    encoder = packing.Encoder(vocabulary)
    rnd = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz" * 3 + "AZéÉèñöÜßяσςΣİ字Å가"
    words = ["".join(rnd.choices(letters, k=rnd.randint(1, 14))) + rnd.choice(["", "", ".", ",", "!!.", "'s", "«.", "7)"])
             for _ in range(20_000)]
    words += ["a" * 3000, "ha" * 30, "don't", "<|endoftext", "<|endoftext|>", "<|ENDOFTEXT|>", "ét", "\x00", "a\xa0b"]
    texts = [" ".join(words[i:i + 7]) for i in range(0, len(words), 7)]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == want


def test_ids_take_two_bytes_where_they_fit():
    for ids, size in (([], 0), ([1, 65535], 4), ([1, 65536], 8)):
        raw = np.array(ids, "<u4").tobytes()
        assert len(packing._narrow(raw)) == size and packing._wide(packing._narrow(raw), len(ids)) == raw


def test_windows_follow_the_queue_served_next():
    """Against serving one token at a time; the third queue gets more than its length asks for."""
    lengths, shares, window = np.array([900, 350, 80, 1]), np.array([600.0, 500.0, 230.0, 1.0]), 64
    want, taken = [], np.zeros(4, int)
    for at in range(lengths.sum()):
        queue = int(np.where(taken < lengths, (taken + 0.5) / shares, np.inf).argmin())
        want.append((queue, int(taken[queue]), at // window))
        taken[queue] += 1
    queue, start = np.array([(q, s) for q in range(4) for s in range(0, lengths[q], 37)]).T
    length = np.minimum(37, lengths[queue] - start)
    got = [(int(queue[d]), int(start[d] + b + i), int(n))
           for piece in packing.Schedule(lengths, shares, window).cut(queue, start, length)
           for d, b, size, n, _ in zip(*piece) for i in range(size)]
    assert sorted(got) == sorted(want)
