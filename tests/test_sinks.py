import os
from datetime import datetime

import pytest
from flightlens import schemas
from flightlens.session import local_path, new_output_path
from flightlens.sources.keyed import upsert, upsert_snapshot
from flightlens.sources.text import read_key_values, write_key_values

OLD = datetime(2027, 1, 1)


def _board(spark, rows):
    return spark.createDataFrame(rows, schemas.ORIGIN_CARRIER_BOARD)


def test_upsert_replaces_inserts_and_keeps(spark):
    existing = _board(spark, [("ORD", "AA", 5, 1, OLD), ("ORD", "UA", 3, 2, OLD),
                              ("CMI", "DL", None, 1, OLD)])
    updates = spark.createDataFrame([("ORD", "AA", 7, 1), ("ATL", "DL", 2, 1)],
                                    "origin string, carrier string, ontime_flights long, rank int")
    merged = {(r.origin, r.carrier): r for r in
              upsert(existing, updates, ["origin", "carrier"]).collect()}
    assert set(merged) == {("ORD", "AA"), ("ORD", "UA"), ("CMI", "DL"), ("ATL", "DL")}
    assert merged[("ORD", "AA")].ontime_flights == 7 and merged[("ORD", "AA")].written_at > OLD
    assert merged[("ORD", "UA")].written_at == OLD
    assert merged[("CMI", "DL")].ontime_flights is None


def test_upsert_twice_is_idempotent(spark):
    existing = _board(spark, [("ORD", "AA", 5, 1, OLD)])
    updates = spark.createDataFrame([("ORD", "AA", 7, 1)],
                                    "origin string, carrier string, ontime_flights long, rank int")
    once = upsert(existing, updates, ["origin", "carrier"])
    twice = upsert(once, updates, ["origin", "carrier"])
    assert _without_time(once) == _without_time(twice)


def _without_time(df):
    return sorted(tuple(r) for r in df.drop("written_at").collect())


def test_upsert_compares_hashes_before_text_keys(spark, capsys):
    updates = spark.createDataFrame([("ORD", "AA", 7, 1)], "origin string, carrier string, ontime_flights long, rank int")
    upsert(_board(spark, []), updates, ["origin", "carrier"]).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line]
    assert sorts and all("Sort [_hash" in line for line in sorts)


def test_repeated_key_fails_and_writes_nothing(spark):
    existing = _board(spark, [("ORD", "AA", 5, 1, OLD)])
    updates = spark.createDataFrame([("ORD", "UA", 7, 1), ("ORD", "UA", 6, 2)],
                                    "origin string, carrier string, ontime_flights long, rank int")
    path = new_output_path(spark, "repeated")
    with pytest.raises(Exception, match="repeated key"):
        upsert_snapshot(existing, updates, ["origin", "carrier"], path)
    written = [f for _, _, files in os.walk(local_path(path)) for f in files
               if f.endswith(".parquet")]
    assert written == []


def test_key_value_roundtrip_splits_at_first_tab(spark):
    df = spark.createDataFrame([("ORD", "10"), ("A\tB", "x\ty")], "k string, v string")
    path = write_key_values(df, new_output_path(spark, "kv"), "k", "v")
    got = sorted(tuple(r) for r in read_key_values(spark, path).collect())
    assert got == [("A", "B\tx\ty"), ("ORD", "10")]


def test_numbers_are_written_in_plain_digits(spark):
    values = [123456789.0, 1.23456789012e10, 0.1, 12345678.25, 0.00001, -3.0, 0.0, 1e25, 1e-30, None, float("nan")]
    df = spark.createDataFrame([(f"k{i:02}", v) for i, v in enumerate(values)], "k string, v double")
    path = write_key_values(df, new_output_path(spark, "kv"), "k", "v", order_by=["k"], single_file=True)
    written = [r.value for r in read_key_values(spark, path).orderBy("key").collect()]
    assert written == ["123456789", "12345678901.2", "0.1", "12345678.25", "0.00001", "-3", "0",
                       "10000000000000000000000000", "0", None, "NaN"]


def test_key_value_write_refuses_existing_folder(spark):
    df = spark.createDataFrame([("ORD", 1)], "k string, v long")
    path = write_key_values(df, new_output_path(spark, "kv"), "k", "v")
    with pytest.raises(Exception):
        write_key_values(df, path, "k", "v")


def test_write_keyed_refuses_repeated_keys(spark):
    from flightlens.sources.keyed import write_keyed
    ok = _board(spark, [("ORD", "AA", 5, 1, OLD), ("ORD", "UA", 3, 2, OLD)])
    written = write_keyed(ok, new_output_path(spark, "keyed"), ["origin", "carrier"])
    assert written.count() == 2
    with pytest.raises(Exception, match="repeated key"):
        write_keyed(ok.unionByName(ok), new_output_path(spark, "keyed"), ["origin", "carrier"])
