"""The small golden input: thirteen raw lines with hand-checked results."""

import pytest
from pyspark.sql import functions as F

from flightlens.operators import punctuality, quality, traffic
from flightlens.operators.ingest import ingest_flight_lines

from line_tables import make_lines

GOLDEN = [
    '2008-03-01,,AA,,CMI,,ORD,,"0700",,0,,-5,0',
    '2008-03-01,,UA,,CMI,,ORD,,"1159",,0,,20,20',
    '2008-03-01,,AA,,CMI,,ORD,,"1200",,0,,0,0',
    '2008-03-03,,AA,,ORD,,LAX,,"1300",,10,,12,12',
    '2008-03-03,,UA,,ORD,,LAX,,"1800",,0,,-8,0',
    '2008-03-03,,DL,,ORD,,LAX,,"2400",,30,,40,40',
    '2008-03-03,,AA,,ORD,,CMI,,"1500",,0,,3,3',
    '2008-03-02,,UA,,ORD,,LAX,,"1400",,-3,,-20,0',
    '2008-02-28,,DL,,ATL,,DFW,,"0900",,0,,0,0',
    '2008-03-01,,DL,,DFW,,SEA,,"1230",,5,,7,7',
    '2008-03-03,,AA,,ORD,,SEA,,"",,,,,',
    "2008-03-03,,AA,,ORD",
    "garbage",
]


@pytest.fixture(scope="module")
def golden(spark):
    typed = ingest_flight_lines(make_lines(spark, GOLDEN))
    return typed.withColumn("leg_id", F.col("line_no").cast("long")).cache()


def test_top_airports(golden):
    rows = traffic.top_airports(golden).collect()
    assert [(r.airport, r.movements, r.rank) for r in rows] == [
        ("ORD", 10, 1), ("CMI", 4, 2), ("LAX", 4, 3), ("DFW", 2, 4), ("SEA", 2, 5), ("ATL", 1, 6)]


def test_top_airports_collapsed(golden):
    rows = traffic.top_airports(golden, ties="collapse").collect()
    assert [(r.airport, r.movements) for r in rows] == [
        ("ORD", 10), ("LAX", 4), ("SEA", 2), ("ATL", 1)]


def test_top_airports_limit_breaks_ties_by_code(golden):
    rows = traffic.top_airports(golden, n=2).collect()
    assert [r.airport for r in rows] == ["ORD", "CMI"]


def test_traffic_concentration(golden):
    row = traffic.traffic_concentration(golden).first()
    assert (row.airports, row.total_movements, row.top_movements, row.rest_movements) == \
        (6, 23, 10, 13)
    assert row.top_share == pytest.approx(10 / 23) and row.rest_share == pytest.approx(13 / 23)


def test_concentration_report_rows(golden):
    rows = traffic.concentration_report(traffic.traffic_concentration(golden)).collect()
    assert [r.label for r in rows] == list(traffic.CONCENTRATION_LABELS)
    assert rows[0].value == 6.0


def test_top_ontime_carriers(golden):
    rows = punctuality.top_ontime_carriers(golden).collect()
    assert [(r.carrier, r.ontime_flights, r.rank) for r in rows] == [
        ("AA", 2, 1), ("DL", 1, 2), ("UA", 1, 3)]


def test_top_carriers_by_origin(golden):
    rows = punctuality.top_carriers_by_origin(golden).collect()
    got = sorted((r.origin, r.rank, r.carrier, r.ontime_flights) for r in rows)
    assert got == [("ATL", 1, "DL", 1), ("CMI", 1, "AA", 2), ("CMI", 2, "UA", 1),
                   ("ORD", 1, "AA", 1), ("ORD", 2, "UA", 1)]


def test_top_destinations_by_origin(golden):
    rows = punctuality.top_destinations_by_origin(golden).collect()
    got = sorted((r.origin, r.dest, r.ontime_flights) for r in rows)
    assert got == [("ATL", "DFW", 1), ("CMI", "ORD", 3), ("ORD", "CMI", 1), ("ORD", "LAX", 1)]


def test_route_carrier_delays(golden):
    rows = punctuality.route_carrier_delays(golden).collect()
    got = sorted((r.origin, r.dest, r.rank, r.carrier, r.mean_arr_delay) for r in rows)
    assert got == [("ATL", "DFW", 1, "DL", 0.0), ("CMI", "ORD", 1, "UA", 20.0),
                   ("CMI", "ORD", 2, "AA", 0.0), ("DFW", "SEA", 1, "DL", 7.0),
                   ("ORD", "CMI", 1, "AA", 3.0), ("ORD", "LAX", 1, "DL", 40.0),
                   ("ORD", "LAX", 2, "AA", 12.0), ("ORD", "LAX", 3, "UA", 0.0)]


def test_fewer_than_five_airports_have_empty_top(golden):
    four = golden.where(F.col("origin").isin("ORD", "ATL") & F.col("dest").isin("LAX", "DFW"))
    row = traffic.traffic_concentration(four).first()
    assert row.airports == 4 and row.top_movements == 0 and row.top_share == 0.0


def test_route_carrier_delays_collapse_keeps_greatest_code(spark):
    rows = [("ORD", "LAX", c, float(d)) for c, d in
            [("AA", 5), ("BB", 5), ("CC", 7), ("DD", 1)]]
    legs = spark.createDataFrame(rows, "origin string, dest string, carrier string, "
                                       "arr_delay double")
    got = [(r.carrier, r.rank) for r in
           punctuality.route_carrier_delays(legs, ties="collapse").orderBy("rank").collect()]
    assert got == [("CC", 1), ("BB", 2), ("DD", 3)]


def test_route_carrier_delays_keep_direction_on_eleven_carriers(spark):
    rows = [("ORD", "LAX", f"C{i:02d}", float(i)) for i in range(11)]
    legs = spark.createDataFrame(rows, "origin string, dest string, carrier string, "
                                       "arr_delay double")
    worst = {r.carrier for r in punctuality.route_carrier_delays(legs).collect()}
    best = {r.carrier for r in punctuality.route_carrier_delays(legs, keep="lowest").collect()}
    assert "C00" not in worst and "C10" not in best and len(worst) == len(best) == 10


def test_valid_and_rejected_rows_split_the_input(golden):
    for query in quality.reject_conditions():
        assert quality.valid_rows(golden, query).count() + \
            quality.rejected_flights(golden, query).count() == golden.count()
