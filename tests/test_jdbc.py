"""Pull numbers of a database target, with made-up answers in place of a database."""

from __future__ import annotations

import duckdb
import pytest

from carelake.sources import jdbc


@pytest.mark.parametrize("table, condition", [
    ("visits", "UPPER(table_name) = UPPER('visits')"),
    ("care.visits", "UPPER(table_name) = UPPER('visits') AND UPPER(table_schema) = UPPER('care')"),
    ('main."Care".`visits`', "UPPER(table_name) = UPPER('visits') AND UPPER(table_schema) = UPPER('Care')"),
])
def test_a_table_is_looked_up_in_its_schema(table, condition):
    assert jdbc.exists_query(table).partition(" WHERE ")[2] == condition


@pytest.fixture
def target(spark, monkeypatch):
    """A target whose database holds care.visits with the pulls 1 to 4."""
    answers = {
        jdbc.exists_query("care.visits"): [(1,)],
        jdbc.exists_query("care.other"): [(0,)],
        jdbc.bounds_query("care.visits", "pull_number"): [(1, 4)],
        jdbc.pull_size_query("care.visits", "pull_number", 5): [(2,)],
    }
    stored = spark.createDataFrame([], "patient_id string, pull_number int")
    monkeypatch.setattr(jdbc, "read_query_jdbc", lambda s, url, query, properties=None: spark.createDataFrame(answers[query]))
    monkeypatch.setattr(jdbc, "read_table_jdbc", lambda *args: stored)
    return lambda table: jdbc.JdbcPullTarget(spark, "jdbc:none", table)


def test_the_next_pull_continues_the_table_of_the_schema(target):
    assert target("care.visits").next_pull_number() == 5
    assert target("care.other").next_pull_number() == 1


def test_an_append_reports_its_pull(spark, target, monkeypatch):
    snapshot, written = spark.createDataFrame([("7",), ("8",)], "patient_id string"), []
    monkeypatch.setattr(jdbc, "append_jdbc", lambda df, *args: written.extend(df.collect()))
    assert target("care.visits").append(snapshot) == (5, 2)
    assert sorted(map(tuple, written)) == [("7", 5), ("8", 5)]

    def fail(*args):
        raise OSError("connection lost")

    monkeypatch.setattr(jdbc, "append_jdbc", fail)
    with pytest.raises(RuntimeError, match="pull 5 in care.visits may be incomplete: connection lost"):
        target("care.visits").append(snapshot)


@pytest.mark.parametrize("values", [
    [*range(100)], [7] * 50 + [1, 2, 10**12], [None] * 5, [], [5], [None, 3, 3, 4] * 10, [-5, 0, 5] * 7,
], ids=["even", "one crowded value", "only NULL", "no rows", "one row", "mixed", "negative"])
@pytest.mark.parametrize("parts", [1, 4, 300])
def test_every_row_meets_one_range(values, parts):
    """The statements, run by an SQL engine in memory on made-up rows."""
    con = duckdb.connect()
    con.execute("CREATE TABLE visits (patient_id BIGINT)")
    if values:
        con.executemany("INSERT INTO visits VALUES (?)", [(v,) for v in values])
    borders = [r[0] for r in con.execute(jdbc.borders_query("visits", "patient_id", parts)).fetchall()]
    conditions = jdbc.range_conditions("patient_id", borders)
    met = [con.execute(f"SELECT count(*) FROM visits WHERE {c}").fetchone()[0] for c in conditions]
    assert sum(met) == len(values) and met[0] == values.count(None)
    if parts == 4 and values == [*range(100)]:
        assert met == [0, 25, 25, 25, 25]


def test_a_copy_with_missing_rows_is_refused(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jdbc, "read_table_jdbc", lambda *args, **kw: spark.createDataFrame([(1,), (1,), (None,)], "id int"))
    for held, path in ((3, f"{tmp_path}/whole"), (4, f"{tmp_path}/part")):
        monkeypatch.setattr(jdbc, "read_query_jdbc", lambda *args: spark.createDataFrame([(held,)], "n long"))
        if held == 3:
            assert jdbc.copy_table_jdbc(spark, "jdbc:none", "visits", path).count() == 3
        else:
            with pytest.raises(jdbc.IncompleteRead, match="3 rows of visits arrived, but it holds 4"):
                jdbc.copy_table_jdbc(spark, "jdbc:none", "visits", path)


def test_a_pull_is_added_by_one_statement(spark, target, monkeypatch):
    """Made-up visits go through a side table; the SQL engine in memory plays the database."""
    con = duckdb.connect()
    con.execute("CREATE SCHEMA care; CREATE TABLE care.visits (pull_number INT, patient_id VARCHAR)")
    con.execute("INSERT INTO care.visits VALUES (4, '1')")

    def load(df, url, table, properties):
        con.execute(f"CREATE TABLE {table} (patient_id VARCHAR, pull_number INT)")
        con.executemany(f"INSERT INTO {table} VALUES (?, ?)", [tuple(r) for r in df.collect()])

    monkeypatch.setattr(jdbc, "append_jdbc", load)
    store = target("care.visits")
    snapshot = spark.createDataFrame([("7",), ("8",)], "patient_id string")
    statements = []
    store.execute = lambda sql: (statements.append(sql), con.execute(sql))
    assert store.append(snapshot) == (5, 2)
    assert sorted(con.execute("SELECT * FROM care.visits").fetchall()) == [(4, "1"), (5, "7"), (5, "8")]
    assert len(statements) == 2 and con.execute("SELECT count(*) FROM duckdb_tables()").fetchone() == (1,)
    assert jdbc.add_pull_query("s", "t", ["a", "b"], False) == "CREATE TABLE t AS SELECT a, b FROM s"
