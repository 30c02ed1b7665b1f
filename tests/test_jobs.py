"""Batch jobs: ingest outputs and counts, text reports, board snapshots."""

from datetime import datetime

import pytest

from flightlens import schemas
from flightlens.plans import jobs
from flightlens.session import local_path, new_output_path

from line_tables import make_lines

# Made-up deliveries: a header, a repeated line, a re-delivered line and a
# malformed line.
FIRST = ["flight_date,carrier_id,carrier",
         "2027-07-04,1,AA,10,CMI,C,ORD,T,0930,0,0,1030,0,0,0,0",
         "2027-07-04,1,UA,11,ORD,C,LAX,T,1300,5,5,1500,5,5,0,0",
         "2027-07-04,1,DL,12,ATL,C"]


def _lines(spark):
    first = make_lines(spark, FIRST, src_file="a.csv", landed_at=datetime(2027, 7, 6))
    again = make_lines(spark, FIRST[1:2], src_file="a.csv", landed_at=datetime(2027, 7, 9),
                       start=2)
    return first.unionByName(first.where("line_no = 3")).unionByName(again)


def test_ingest_writes_table_quarantine_and_counts(spark):
    out = new_output_path(spark, "ingest-test")
    result = jobs.ingest_lines(_lines(spark), out)
    assert result.counts == {"lines_read": 6, "repeats_dropped": 2, "headers_dropped": 1,
                             "malformed": 1}
    typed = jobs.read_ingested(spark, result)
    assert typed.count() == 3
    quarantine = spark.read.parquet(result.quarantine_path).collect()
    assert [(r.line_no, r.line) for r in quarantine] == [(4, FIRST[3])]


def test_report_is_ranked_text_without_header(spark):
    out = new_output_path(spark, "report-test")
    flights = jobs.read_ingested(spark, jobs.ingest_lines(_lines(spark), f"{out}/ingest"))
    jobs.airport_traffic_report(flights, out)
    text = spark.read.text(f"{out}/report").collect()
    assert [r.value for r in text] == ["ORD\t2", "ATL\t1", "CMI\t1", "LAX\t1"]


def test_board_job_upserts_a_new_snapshot(spark):
    out = new_output_path(spark, "board-test")
    flights = jobs.read_ingested(spark, jobs.ingest_lines(_lines(spark), f"{out}/ingest"))
    old = datetime(2027, 1, 1)
    board = spark.createDataFrame([("CMI", "AA", 9, 1, old), ("SEA", "UA", 3, 1, old)],
                                  schemas.ORIGIN_CARRIER_BOARD)
    merged = {(r.origin, r.carrier): r for r in
              jobs.origin_carrier_board(flights, board, out).collect()}
    assert merged[("CMI", "AA")].ontime_flights == 1 and merged[("CMI", "AA")].written_at > old
    assert merged[("SEA", "UA")].written_at == old
    assert ("ORD", "UA") not in merged  # five-minute departure delay: not on time


def test_nightly_run_produces_seven_outputs(spark, small_dir):
    summary = {r.output: r.rows for r in jobs.nightly_report_run(spark, small_dir).collect()}
    assert set(summary) == {"airport_traffic_report", "traffic_concentration_report",
                            "ontime_carriers_report", "origin_carrier_board",
                            "origin_dest_board", "route_carrier_board", "trip_board"}
    assert summary["traffic_concentration_report"] == 6
    assert all(n > 0 for n in summary.values())


def test_outputs_go_below_the_checkpoint_folder(spark):
    root = local_path(spark.sparkContext.getCheckpointDir())
    assert local_path(new_output_path(spark, "x")).startswith(root)


def test_ingest_of_no_lines_writes_empty_tables(spark):
    out = new_output_path(spark, "empty-ingest-test")
    result = jobs.ingest_lines(spark.createDataFrame([], schemas.FLIGHT_LINES), out)
    assert set(result.counts.values()) == {0}
    assert jobs.read_ingested(spark, result).count() == 0


def test_text_folder_report_counts_every_line(spark):
    work = new_output_path(spark, "text-folder-test")
    _lines(spark).select("line").write.text(f"{work}/in")
    top = jobs.text_folder_top_airports(spark, f"{work}/in", f"{work}/out", n=3)
    assert [tuple(r) for r in top.collect()] == [("ORD", 4, 1), ("CMI", 2, 2), ("LAX", 2, 3)]
    assert [r.value for r in spark.read.text(f"{work}/out").collect()] == ["ORD\t4", "CMI\t2", "LAX\t2"]
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.text_folder_top_airports(spark, f"{work}/in", f"{work}/out", n=3)
