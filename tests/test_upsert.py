"""The upsert against repeated, empty, late and many batches. All rows are made up for the test."""

import os
import random

from surveyspark.sources import upsert
from surveyspark.sources.tables import Tables
from surveyspark.sources.upsert import read_latest, replaced_parts, upsert_latest
from surveyspark.streaming import ingest

ROW = "response_id bigint, received_at int, answer string"


def _size(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_repeated_batches_change_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    batch = lambda rows: spark.createDataFrame(rows, ROW)
    rows = lambda: sorted(map(tuple, read_latest(spark, table, ROW).collect()))
    assert rows() == []
    first, second = [(i, 1, "old") for i in range(40)], [(i, 2, "new") for i in range(20, 60)]
    upsert_latest(batch(first), table, "0")
    before = _size(table)
    upsert_latest(batch(second[:2]), table, "1a")
    assert _size(table) - before < 2 * before
    upsert_latest(batch(second), table, "1")
    expected = [(i, 1, "old") for i in range(20)] + [(i, 2, "new") for i in range(20, 60)]
    assert rows() == expected
    for name, again in (("0", first), ("1", second)):
        upsert_latest(batch(again), table, name)
        assert rows() == expected
    upsert_latest(batch([]), table, "2")
    upsert_latest(batch([(5, 3, "newer"), (6, 0, "older")]), table, "3")
    assert rows() == [(5, 3, "newer") if r[0] == 5 else r for r in expected]


def test_many_batches_gather_in_few_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "FAN_IN", 3)
    table, latest, draw = str(tmp_path / "table"), {}, random.Random(1)
    for number in range(10):
        rows = {k: (k, draw.randrange(1000) * 10 + number, f"b{number}") for k in draw.choices(range(30), k=8)}
        latest |= {k: max(r, latest.get(k, r)) for k, r in rows.items()}
        upsert_latest(spark.createDataFrame(list(rows.values()), ROW), table, f"b-{number}")
        # A merge that broke off leaves a part without its mark, which nobody reads.
        os.makedirs(f"{table}/part-1-broken/rows", exist_ok=True)
    assert sorted(map(tuple, read_latest(spark, table, ROW).collect())) == sorted(latest.values())
    complete, replaced = upsert._parts(spark, table)
    assert len(complete - replaced) == 2 and len(replaced_parts(spark, table)) == 12


def test_a_delivery_without_known_waves_gives_an_empty_table(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    table = str(tmp_path / "clean")
    ingest.merge_deliveries(tables.responses.limit(0), tables.waves, table, str(tmp_path / "quarantine"), "test", 0)
    assert ingest.read_clean_table(spark, table).count() == 0
