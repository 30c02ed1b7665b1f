"""The line stream equals a batch ingest of everything landed, across restarts."""

import os
from datetime import datetime
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from flightlens import schemas
from flightlens.operators.ingest import ingest_flight_lines
from flightlens.operators.traffic import airport_traffic
from flightlens.session import new_output_path
from flightlens.streaming import LineStreamJob, delivery_sessions, line_stream, start_delivery_sessions
from flightlens.streaming.incremental import DeltaAggregate, KeyedLog, side_by_side

from line_tables import make_lines

# Made-up deliveries: the second re-delivers line 2 of the first with a new
# destination, and repeats one of its own lines within the delivery.
FIRST = ["2027-07-04,1,AA,10,CMI,C,ORD,T,0930,0,0,1030,0,0,0,0",
         "2027-07-04,1,UA,11,ORD,C,LAX,T,1300,5,5,1500,5,5,0,0",
         "flight_date,carrier_id,carrier"]
SECOND = ["2027-07-05,1,DL,12,ATL,C,ORD,T,0800,0,0,0900,-3,0,0,0",
          "2027-07-05,1,DL,12,ATL,C,ORD,T,0800,0,0,0900,-3,0,0,0",
          "bad line"]


def _deliveries(spark):
    first = make_lines(spark, FIRST, src_file="a.csv", landed_at=datetime(2027, 7, 6))
    again = make_lines(spark, ["2027-07-04,1,UA,11,ORD,C,SEA,T,1300,5,5,1500,5,5,0,0"],
                       src_file="a.csv", landed_at=datetime(2027, 7, 8), start=2)
    second = make_lines(spark, SECOND[:1], src_file="b.csv", landed_at=datetime(2027, 7, 7))
    second = second.unionByName(second).unionByName(
        make_lines(spark, SECOND[2:], src_file="b.csv", landed_at=datetime(2027, 7, 7), start=2))
    return [first, second, again]


def test_stream_with_restart_equals_batch(spark):
    work = new_output_path(spark, "stream-test")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    job = LineStreamJob(f"{work}/state")
    deliveries = _deliveries(spark)
    for i, delivery in enumerate(deliveries):
        delivery.coalesce(1).write.parquet(f"{landing}/delivery={i:03d}")
        job.run_available(line_stream(spark, landing, 1), checkpoint)
    everything = deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2])
    batch = ingest_flight_lines(everything)
    assert sorted(map(tuple, job.typed_table(spark).collect())) == \
        sorted(map(tuple, batch.collect()))
    expected = {r.airport: r.movements for r in airport_traffic(batch).collect()}
    got = {r.airport: r.movements for r in job.airport_traffic(spark).collect()}
    assert got == expected and got["SEA"] == 1 and "LAX" not in got
    quality = {r.src_file: (r.lines, r.header_lines, r.malformed)
               for r in job.delivery_quality(spark).where(F.col("src_file") == "b.csv").collect()}
    assert quality == {"b.csv": (2, 0, 1)}


def test_replayed_batch_is_idempotent(spark):
    work = new_output_path(spark, "stream-replay")
    job = LineStreamJob(f"{work}/state", ["typed", "airport_traffic"])
    batch = _deliveries(spark)[0]
    job.process_batch(batch, 0)
    job.process_batch(batch, 0)
    got = {r.airport: r.movements for r in job.airport_traffic(spark).collect()}
    assert got == {"CMI": 1, "ORD": 2, "LAX": 1}


def _day_line(day, origin, dest):
    return f"2027-07-{day:02d},1,AA,10,{origin},C,{dest},T,0930,0,0,1030,0,0,0,0"


def test_watermarked_daily_traffic_drops_lines_for_closed_days(spark):
    from flightlens.streaming import start_daily_traffic
    work = new_output_path(spark, "watermark-test")
    landing, output, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    # Made-up deliveries: days 1-5, then days 9-10 plus a late line for day 1.
    waves = [
        [_day_line(d, "CMI", "ORD") for d in range(1, 6)],
        [_day_line(9, "ORD", "LAX"), _day_line(10, "ORD", "LAX"), _day_line(1, "ATL", "DFW")],
    ]
    for i, texts in enumerate(waves):
        make_lines(spark, texts, src_file=f"d{i}.csv",
                   landed_at=datetime(2027, 7, 11 + i)).coalesce(1) \
            .write.parquet(f"{landing}/delivery={i:03d}")
        start_daily_traffic(line_stream(spark, landing, 1), output, checkpoint,
                            allowance="3 days").awaitTermination()
    rows = {(r.airport, r.flight_date.day): r.movements
            for r in spark.read.parquet(output).collect()}
    # Days 1-5 closed once the watermark passed them (latest day 10 minus 3);
    # the late day-1 line from ATL arrived after day 1 closed and is dropped.
    assert rows[("CMI", 1)] == 1 and rows[("ORD", 5)] == 1
    assert ("ATL", 1) not in rows and ("DFW", 1) not in rows
    assert ("LAX", 10) not in rows


def test_watermarked_days_ignore_session_zone_and_impossible_dates(spark):
    from flightlens.streaming import start_daily_traffic
    work = new_output_path(spark, "watermark-zone-test")
    landing, output, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    # Made-up deliveries: the first also holds a flight dated far in the future.
    future = _day_line(1, "AAA", "BBB").replace("2027-07-01", "2099-01-01")
    waves = [[_day_line(1, "CMI", "ORD"), future], [_day_line(2, "CMI", "ORD")],
             [_day_line(9, "CMI", "ORD")], [_day_line(10, "CMI", "ORD")]]
    zone = spark.conf.get("spark.sql.session.timeZone")
    for i, texts in enumerate(waves):
        make_lines(spark, texts, src_file=f"d{i}.csv", landed_at=datetime(2027, 7, 12)) \
            .coalesce(1).write.parquet(f"{landing}/delivery={i:03d}")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        start_daily_traffic(line_stream(spark, landing, 1), output, checkpoint,
                            allowance="3 days").awaitTermination()
        rows = {(r.airport, str(r.flight_date)): r.movements for r in spark.read.parquet(output).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == {(airport, day): 1 for airport in ("CMI", "ORD") for day in ("2027-07-01", "2027-07-02")}


def test_board_follows_each_batch_and_keeps_left_keys(spark):
    work = new_output_path(spark, "board-stream-test")
    old = datetime(2027, 1, 1)
    seed = spark.createDataFrame([("CMI", "AA", 9, 1, old), ("SEA", "UA", 3, 1, old)],
                                 schemas.ORIGIN_CARRIER_BOARD)
    job = LineStreamJob(f"{work}/state", ["origin_carrier_board"], board_seed=seed)
    on_time = _day_line(1, "CMI", "ORD")
    carrier = on_time.split(",")[2]
    waves = [[on_time] * 2, [on_time.replace(f",{carrier},", ",ZZ,")] * 3]
    for i, texts in enumerate(waves):
        make_lines(spark, texts, src_file=f"d{i}.csv", landed_at=datetime(2027, 7, 11 + i)) \
            .coalesce(1).write.parquet(f"{work}/landing/delivery={i}")
        job.run_available(line_stream(spark, f"{work}/landing", 1), f"{work}/checkpoint")
    board = {(r.origin, r.carrier): (r.ontime_flights, r.rank) for r in job.board(spark).collect()}
    expected = {("CMI", "AA"): (9, 1), ("SEA", "UA"): (3, 1), ("CMI", "ZZ"): (3, 1)}
    assert board == {**expected, ("CMI", carrier): (2, 2)}


def test_bursts_are_written_once_they_have_ended(spark):
    work = new_output_path(spark, "sessions-test")
    # Made-up deliveries: a file sent three times within days and again a month later, and another one.
    days = [("a.csv", 1, 2), ("a.csv", 3, 1), ("b.csv", 4, 1), ("a.csv", 8, 1), ("a.csv", 30, 1)]
    for i, (name, day, count) in enumerate(days):
        make_lines(spark, ["x"] * count, src_file=name, landed_at=datetime(2027, 7, day)).coalesce(1) \
            .write.parquet(f"{work}/in/delivery={i:03d}")
        start_delivery_sessions(line_stream(spark, f"{work}/in", 1), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    ended = {("a.csv", 1, 8, 3, 4), ("b.csv", 4, 4, 1, 1)}

    def bursts(table):
        return {(r.src_file, r.first_landed_at.day, r.last_landed_at.day, r.deliveries, r.lines) for r in table.collect()}

    assert bursts(spark.read.parquet(f"{work}/out")) == ended
    table = spark.read.schema(schemas.FLIGHT_LINES).parquet(f"{work}/in")
    assert bursts(delivery_sessions(table)) == ended | {("a.csv", 30, 30, 1, 1)}


def test_a_batch_of_many_files_is_logged_in_few(spark):
    work = new_output_path(spark, "log-files-test")
    job = LineStreamJob(f"{work}/state", ["typed"])
    lines = make_lines(spark, [_day_line(1, "CMI", "ORD")] * 40)
    job.process_batch(lines.withColumn("src_file", F.concat("src_file", F.col("line_no").cast("string"))), 0)
    files = spark.read.parquet(f"{work}/state/typed_log/batch_id=0").select(F.input_file_name()).distinct()
    assert job.typed_table(spark).count() == 40 and files.count() <= 4


def test_state_is_kept_in_few_partitions(spark):
    work = new_output_path(spark, "state-partitions-test")
    make_lines(spark, ["x"]).write.parquet(f"{work}/in/delivery=0")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        start_delivery_sessions(line_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    state = work.removeprefix("file:") + "/checkpoint/state/0"
    partitions = [name for name in os.listdir(state) if name.isdigit()]
    assert 0 < len(partitions) <= 2 * spark.sparkContext.defaultParallelism


def test_outputs_of_a_batch_are_written_side_by_side(spark, monkeypatch):
    job = LineStreamJob(new_output_path(spark, "side-by-side-test"), ["deliveries"])
    met = Barrier(2)
    # Each write waits for the other one, so writing them in turn would time out.
    for owner, name in ((KeyedLog, "write"), (DeltaAggregate, "apply")):
        original = getattr(owner, name)

        def together(self, rows, batch_id, original=original):
            met.wait(timeout=60)
            original(self, rows, batch_id)

        monkeypatch.setattr(owner, name, together)
    job.process_batch(make_lines(spark, FIRST), 0)
    assert [r.lines for r in job.delivery_quality(spark).collect()] == [3]


def test_a_failed_output_fails_the_batch(spark):
    def fail():
        raise ValueError("no space")

    with pytest.raises(ValueError, match="no space"):
        side_by_side(spark, lambda: None, fail)


def test_log_is_read_for_continued_deliveries_only(spark, monkeypatch):
    job = LineStreamJob(new_output_path(spark, "continued-test"), ["deliveries"])
    early, late = datetime(2027, 7, 6), datetime(2027, 7, 7)
    job.process_batch(make_lines(spark, FIRST[:2], landed_at=early), 0)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedLog, "rows", lambda *_, **__: pytest.fail("a new delivery has no earlier lines"))
        job.process_batch(make_lines(spark, FIRST, landed_at=late), 1)
    # The rest of the first delivery comes with lines that were counted already.
    job.process_batch(make_lines(spark, FIRST, landed_at=early), 2)
    assert {r.landed_at: (r.lines, r.header_lines) for r in job.delivery_quality(spark).collect()} == {early: (3, 1), late: (3, 1)}
