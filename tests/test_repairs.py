"""Repeated lines, commas inside quotes, delay outliers and airport closures on made-up rows."""

from datetime import date, datetime

import pyspark.sql.functions as F

from flightlens.operators.ingest import quote_aware_flights
from flightlens.operators.network import hub_closures
from flightlens.operators.punctuality import route_delay_outliers
from flightlens.operators.quality import duplicate_flight_lines, file_quality_summary

from line_tables import make_lines

FIRST, SECOND = datetime(2027, 7, 6), datetime(2027, 7, 30)


def test_repeated_lines_tell_copies_from_deliveries(spark):
    first = make_lines(spark, ["a", "b", "c", "d"], landed_at=FIRST)
    lines = (first.unionByName(first.where("line_no = 1"))
             .unionByName(make_lines(spark, ["b"], landed_at=SECOND, start=2))
             .unionByName(make_lines(spark, ["changed"], landed_at=SECOND, start=3)))
    found = {r.line_no: (r.copies, r.deliveries, r.first_landed_at, r.last_landed_at, r.same_text)
             for r in duplicate_flight_lines(lines).collect()}
    assert found == {1: (2, 1, FIRST, FIRST, True), 2: (2, 2, FIRST, SECOND, True),
                     3: (2, 2, FIRST, SECOND, False)}


def test_quoted_commas_stay_in_their_field(spark):
    # Made-up lines: quoted city with a comma, none, a quote that never closes, a comma first.
    texts = ['2027-07-04,1,AA,10,CMI,"Champaign, IL",ORD,T,0930,0,1,1030,2,3,0,0',
             '2027-07-04,1,UA,10,CMI,"Champaign",ORD,T,0930,0,1,1030,2,3,0,0',
             '2027-07-04,1,DL,10,ATL,"Atlanta, GA,ORD',
             ',1,"A,B",10,CMI,"q""s, x",ORD,T,0930,0,1,1030,2,3,0,0']
    rows = {r.line_no: r for r in quote_aware_flights(make_lines(spark, texts)).collect()}
    assert [rows[i].repaired for i in (1, 2, 3, 4)] == [True, False, True, True]
    assert [rows[i].malformed for i in (1, 2, 3, 4)] == [False, False, True, False]
    for i in (1, 2, 4):
        assert (rows[i].dest, rows[i].dep_delay, rows[i].arr_delay) == ("ORD", 1.0, 3.0)
    assert rows[1].flight_date == date(2027, 7, 4) and rows[4].flight_date is None
    assert rows[4].carrier == "A,B" and rows[3].dest is None


def test_file_summary_reads_the_latest_delivery_only(spark):
    old = "2027-07-04,1,AA,10,CMI,C,ORD,T,0930,0,0,1030,0,0,0,0"
    lines = (make_lines(spark, [old, "bad", old], landed_at=FIRST)
             .unionByName(make_lines(spark, ["flight_date,x", old, old.replace("CMI", "")], landed_at=SECOND)))
    row, = file_quality_summary(lines).collect()
    assert tuple(row) == ("f1.csv", SECOND, 3, 1, 0, 1, 2, date(2027, 7, 4), date(2027, 7, 4))


def test_one_extreme_delay_is_an_outlier_of_its_route(spark):
    delays = [float(i % 2) for i in range(39)] + [500.0]
    rows = [(i, "CMI", "ORD", d) for i, d in enumerate(delays)] + [(100, "CMI", "ATL", 900.0)]
    flights = spark.createDataFrame(rows, "leg_id long, origin string, dest string, arr_delay double")
    row, = route_delay_outliers(flights).collect()
    mean = sum(delays) / 40
    deviation = (sum((d - mean) ** 2 for d in delays) / 40) ** 0.5
    assert row.leg_id == 39 and abs(row.z - (500 - mean) / deviation) < 1e-9


def test_closures_count_pairs_without_another_way(spark):
    routes = [("A", "B"), ("B", "C"), ("A", "D"), ("D", "C"), ("D", "E"), ("E", None), ("A", "A")]
    flights = spark.createDataFrame(routes, "origin string, dest string").withColumn("n", F.lit(1))
    found = {r.airport: (r.connected_pairs, r.dependent_pairs) for r in hub_closures(flights).collect()}
    assert found == {"A": (0, 0), "B": (1, 0), "C": (0, 0), "D": (2, 1), "E": (0, 0)}
