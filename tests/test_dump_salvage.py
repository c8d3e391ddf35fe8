"""Profiles recovered from dumps that break off, compared with plain Python."""

import json
from collections import Counter

import pytest

from profileflow.functions.elements import element_spans
from profileflow.plans.dump_jobs import dump_salvage, salvaged_elements
from tests.brute import FLAT, decode_value, integer, read_rows, text


def _fields(o):
    return tuple(integer(o.get(f)) if f == "age" else text(o.get(f)) for f in FLAT)


def _complete_objects(content):
    """Elements of a cut-off array, found by trying every closing brace."""
    found, start = [], content.index("[") + 1
    for end, c in enumerate(content):
        if c == "}":
            try:
                found = json.loads(content[start - 1:end + 1] + "]")
            except ValueError:
                pass
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_salvage_matches_plain_python(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    known = {decode_value(m["value"])["id"] for m in read_rows(data_dir, "topic_messages")}
    known |= {u["id"] for u in read_rows(data_dir, "users")}
    want = set()
    for d in read_rows(data_dir, "dump_files"):
        try:
            json.loads(d["content"])
        except ValueError:
            for i, o in enumerate(_complete_objects(d["content"])):
                want.add((d["file_id"], d["run_id"], i, *_fields(o), o.get("id") is not None and o["id"] not in known))
    topic = str(tmp_path / "topic")
    got = [tuple(r) for r in dump_salvage(spark, data_dir, topic).collect()]
    assert len(got) == len(want) and set(got) == want

    lost = {r[3] for r in want if r[-1]}
    for _ in range(2):  # the second call publishes nothing more
        sent = [json.loads(bytes(m.value)) for m in spark.read.parquet(topic).collect()]
        assert Counter(m["id"] for m in sent) == Counter(lost)
        dump_salvage(spark, data_dir, topic)


def test_dump_cut_at_any_point_gives_its_first_elements(spark):
    # Made-up elements: only objects give rows, but all count as positions.
    items = [{"id": "a}]", "age": 3}, 12, {"id": "\\\"é,{", "picture": None}, [{"id": "inner"}], {"id": "z"}]
    whole = json.dumps(items, indent=4, ensure_ascii=False)
    ends = [end for _, end in element_spans(whole)]
    assert len(ends) == len(items)
    cuts = [(n, 0, whole[:n]) for n in range(len(whole))]
    got = {}
    for r in salvaged_elements(spark.createDataFrame(cuts, "file_id bigint, run_id bigint, content string")).collect():
        got.setdefault(r.file_id, {})[r.position] = (r.id, r.age)
    for n, _, _ in cuts:
        want = {i: (o["id"], o.get("age")) for i, o in enumerate(items) if isinstance(o, dict) and ends[i] <= n}
        assert got.get(n, {}) == want


def test_nothing_behind_a_fault_is_salvaged(spark):
    texts = ['[{"id": "a"} x, {"id": "b"}]', '[NaN, {"id": "c"}]', '{"id": "d"}, [', " \n[{\"id\": \"e\"}, ", "", None,
             '[{"id": "f"}]', "[" * 100_000]
    df = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "file_id bigint, run_id bigint, content string")
    assert {(r.file_id, r.id) for r in salvaged_elements(df).collect()} == {(0, "a"), (3, "e")}


def test_whole_files_reach_python_in_small_batches(spark):
    from profileflow.functions.elements import leading_objects, without_elements
    files = spark.createDataFrame([('[{"a": 1}, 2]', [1]), (None, [0])], "content string, gone array<int>")
    df = files.select(leading_objects("content").alias("objects"), without_elements("content", "gone").alias("rest"))
    assert [tuple(r) for r in df.collect()] == [(['{"a": 1}', None], '[{"a": 1}]'), ([], None)]
    assert "ArrowEvalPython" not in df._jdf.queryExecution().executedPlan().toString()
