"""What writers refuse, replace and continue; components on long chains. All rows are made up."""

import pytest

from profileflow.operators.components import connected_components
from profileflow.operators.identity import clusters, golden_records
from profileflow.plans.table_jobs import write_by_year
from profileflow.schemas import STORED_COLUMNS, STORED_SCHEMA
from profileflow.sinks.topic import publish_to_folder, to_messages
from profileflow.sinks.users_table import UsersTable


def users(spark, *rows):
    """Stored rows from dicts; columns not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in STORED_COLUMNS) for r in rows], STORED_SCHEMA)


def test_ensure_leaves_foreign_data_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    users(spark, {"id": "a"}, {"id": "b"}).write.parquet(path)
    with pytest.raises(ValueError, match="left as it is|left as it was"):
        UsersTable(spark, path).ensure()
    assert spark.read.parquet(path).count() == 2


def test_writers_refuse_rows_that_break_the_rules(spark, tmp_path):
    table = UsersTable(spark, str(tmp_path / "t"))
    table.ensure(users(spark, {"id": "a"}))
    for bad in ([{"id": "a"}], [{"id": None}], [{"id": "b"}, {"id": "b"}], [{"id": "c", "first_name": "x" * 300}]):
        with pytest.raises(ValueError):
            table.append(users(spark, *bad))
    with pytest.raises(ValueError):
        table.upsert(users(spark, {"id": "a"}, {"id": "a"}), str(tmp_path / "s"))
    table.append(users(spark, {"id": "b"}))
    table.upsert(users(spark, {"id": "a", "first_name": "new"}), str(tmp_path / "s"))
    assert sorted((r["id"], r["first_name"]) for r in table.read().collect()) == [("a", "new"), ("b", None)]


def test_topic_folder_continues_offsets_and_replaces_a_batch(spark, tmp_path):
    messages = to_messages(users(spark, *[{"id": str(i)} for i in range(8)]).repartition(3), ["id"], "t")
    plain, batches = str(tmp_path / "plain"), str(tmp_path / "batches")
    for _ in range(2):
        publish_to_folder(messages, plain)
    assert spark.read.parquet(plain).select("partition", "offset").distinct().count() == 16
    for batch in (0, 1, 1):
        publish_to_folder(messages, batches, batch)
    assert spark.read.parquet(batches).select("offset").distinct().count() == 16
    assert spark.read.parquet(batches).count() == 16


def test_yearly_rewrite_drops_years_that_are_gone(spark, tmp_path):
    path = str(tmp_path / "y")
    write_by_year(users(spark, {"id": "a", "registered_date": "2001-01-01T00:00:00Z"}), path)
    write_by_year(users(spark, {"id": "b", "registered_date": "2002-01-01T00:00:00Z"}), path)
    assert [r["id"] for r in spark.read.parquet(path).collect()] == ["b"]


@pytest.mark.parametrize("n", [90, 1000])
def test_long_chains_are_one_component(spark, tmp_path, n):
    order = [0, *range(n - 1, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5000), (7, None)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges, str(tmp_path)).collect()}
    assert got == {**dict.fromkeys(range(n), 0), 5000: 5000}
    assert len(list(tmp_path.glob("round=*"))) <= 14


def test_edges_of_a_hub_are_not_gathered(spark, tmp_path, monkeypatch):
    from profileflow.operators import components
    monkeypatch.setattr(components, "HUB", 5)
    edges = [(0, i) for i in range(1, 20)] + [(19, 30), (30, 31), (40, 41)] + [(50, i) for i in range(45, 60)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), str(tmp_path)).collect()
    assert {r["node"]: r["component"] for r in got} == {
        **dict.fromkeys([*range(20), 30, 31], 0), 40: 40, 41: 40, **dict.fromkeys(range(45, 60), 45)}


def test_clusters_are_labelled_by_number(spark, tmp_path, monkeypatch):
    from profileflow.operators import identity
    seen = []
    monkeypatch.setattr(identity, "connected_components",
                        lambda edges, work: seen.append(edges) or connected_components(edges, work))
    profiles = spark.createDataFrame([("b", "x@m.example", None, None), ("a", "x@m.example", None, None)],
                                     "id string, email string, phone string, username string")
    assert {tuple(r) for r in clusters(profiles, str(tmp_path)).collect()} == {("a", "a", 2), ("b", "a", 2)}
    assert [t for _, t in seen[0].dtypes] == ["bigint", "bigint"]


def test_golden_record_takes_latest_values_and_falls_back_to_the_stored_row(spark, tmp_path):
    schema = "id string, email string, phone string, username string, city string, at int"
    profiles = spark.createDataFrame([
        ("b", "X@m.example ", None, "u1", "old", 1), ("a", "x@m.example", "1", None, "new", 2),
        ("a", "x@m.example", "1", None, None, 3), ("c", "z@m.example", None, None, "lone", 1)], schema)
    members = clusters(profiles, str(tmp_path))
    assert {tuple(r) for r in members.collect()} == {("a", "a", 2), ("b", "a", 2)}
    stored = spark.createDataFrame([("b", None, "9", None, "kept", 0)], schema)
    row = golden_records(profiles, members, stored, ["email", "phone", "username", "city"], ["at"]).first()
    assert (row["cluster_id"], row["primary_id"], row["n_stored"]) == ("a", "b", 1)
    assert (row["phone"], row["username"], row["city"], row["last_seen"]) == ("1", "u1", "new", 3)
