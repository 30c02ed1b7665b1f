"""Trips of several flights, steady periods, forecasts and like-for-like delays, against plain definitions."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from flightlens.operators.approx import frequent_routes
from flightlens.operators.betweenness import betweenness
from flightlens.operators.departures import busiest_hours, previous_departures
from flightlens.operators.multi_stop import earliest_arrivals
from flightlens.operators.trends import cheapest_split, like_for_like_delays, ontime_rate_periods, route_delay_changes, traffic_forecast
from flightlens.plans.deliveries import gated_ingest
from flightlens.session import new_output_path

from line_tables import make_lines

DAY = date(2027, 7, 4)


def minutes(hhmm):
    return int(hhmm[:2]) * 60 + int(hhmm[2:])


def test_trips_equal_a_search_through_all_of_them(spark):
    random.seed(3)
    flights = []
    for _ in range(260):
        dep = random.randrange(0, 1300)
        arr = min(dep + random.randrange(20, 300), 1439)
        flights.append((DAY + timedelta(random.randrange(2)), random.choice("ABCDEFG"), random.choice("ABCDEFG"),
                        *(f"{t // 60:02}{t % 60:02}" for t in (dep, arr))))
    odd = [(DAY, "A", "H", "2400", "2430"), (DAY, "A", "H", "1200", "0100"), (DAY, "A", "H", "900", "1000"),
           (DAY, None, "H", "0900", "1000"), (None, "A", "H", "0900", "1000"), (DAY, "A", "H", "0900", None)]
    best = {}

    def follow(day, path, free, arrival):
        for d, a, b, dep, arr in flights:
            if d == day and a == path[-1] and minutes(dep) >= free and minutes(arr) > minutes(dep) and len(path) <= 4:
                trip = [*path, b]
                if b != path[0]:
                    key = path[0], b, day, len(path)
                    best[key] = min(best.get(key, "9"), arr)
                follow(day, trip, minutes(arr) + 30, arr)

    for day in (DAY, DAY + timedelta(1)):
        for start in "ABCDEFG":
            follow(day, [start], 0, None)
    want = {k: v for k, v in best.items() if all(best.get((*k[:3], n), "9") > v for n in range(1, k[3]))}
    rows = earliest_arrivals(spark.createDataFrame(
        flights + odd, "flight_date date, origin string, dest string, dep_time string, arr_time string")).collect()
    assert {(r.origin, r.dest, r.flight_date, r.legs): r.arr_time for r in rows} == want and len(rows) == len(want)
    assert {n for *_, n in want} >= {1, 2, 3}
    for r in rows:
        free = 0
        for a, b in zip(r.path, r.path[1:]):
            free = 30 + min(minutes(f[4]) for f in flights if f[:3] == (r.flight_date, a, b) and free <= minutes(f[3]) < minutes(f[4]))
        assert free - 30 == minutes(r.arr_time) and (r.path[0], r.path[-1], len(r.path)) == (r.origin, r.dest, r.legs + 1)


def test_the_cheapest_split_beats_all_others():
    random.seed(4)
    for _ in range(60):
        counts = [random.randrange(1, 30) for _ in range(random.randrange(1, 9))]
        hits = [random.randrange(n + 1) for n in counts]

        def cost(cuts):
            sums = [(sum(counts[a:b]), sum(hits[a:b])) for a, b in zip(cuts, cuts[1:])]
            return sum(k * (n - k) / n + 1.5 for n, k in sums)

        size = len(counts)
        least = min(cost([0, *inner, size]) for r in range(size) for inner in combinations(range(1, size), r))
        found = cheapest_split(np.array(counts), np.array(hits), 1.5)
        assert [a for a, _ in found[1:]] == [b for _, b in found[:-1]]
        assert cost([0, *(b for _, b in found)]) == pytest.approx(least)


def test_a_lasting_change_starts_a_period(spark):
    rows = [("CMI", DAY + timedelta(d), float(i % 2 if d < 20 else i % 10)) for d in range(40) for i in range(20)]
    rows += [("ORD", DAY, 0.0), ("ORD", DAY, None), (None, DAY, 0.0)]
    found = ontime_rate_periods(spark.createDataFrame(rows, "origin string, flight_date date, dep_delay double")).collect()
    assert {tuple(r) for r in found} == {("CMI", DAY, DAY + timedelta(19), 400, 0.5), ("ORD", DAY, DAY, 1, 1.0),
                                         ("CMI", DAY + timedelta(20), DAY + timedelta(39), 400, 0.1)}


def test_a_route_changes_where_its_mean_delay_does(spark):
    random.seed(7)
    rows = [("CMI", "ORD", DAY + timedelta(d), random.gauss(5 if d < 30 else 25, 6)) for d in range(60) for _ in range(3)]
    rows += [("ORD", "CMI", DAY + timedelta(d), random.gauss(5, 6)) for d in range(60)] + [("ORD", "LAX", DAY, 5.0)]
    found, = route_delay_changes(spark.createDataFrame(rows, "origin string, dest string, flight_date date, arr_delay double")).collect()
    assert (found.origin, found.dest, found.change_date) == ("CMI", "ORD", DAY + timedelta(30))
    assert (found.flights_before, found.flights_after) == (90, 90) and found.mean_after - found.mean_before > 15


def test_betweenness_equals_a_count_of_shortest_routes(spark):
    random.seed(12)
    routes = {(a, b) for a in "ABCDEFGH" for b in "ABCDEFGH" if random.random() < 0.22} | {("X", "Y"), ("A", "A")}
    names = sorted({a for r in routes for a in r})
    parts = dict.fromkeys(names, 0.0)
    for start in names:
        for end in set(names) - {start}:
            paths = [[start]]
            while paths and all(p[-1] != end for p in paths):
                paths = [[*p, b] for p in paths for a, b in routes if a == p[-1] and b not in p]
            shortest = [p for p in paths if p[-1] == end]
            for name in (a for p in shortest for a in p[1:-1]):
                parts[name] += 1 / len(shortest)
    found = betweenness(spark.createDataFrame([*routes, ("A", None)], "origin string, dest string")).collect()
    assert {r.airport: round(r.pairs, 9) for r in found} == {a: round(v, 9) for a, v in parts.items()}
    assert max(parts.values()) > 2 and all(r.share == pytest.approx(r.pairs / (len(names) - 1) / (len(names) - 2)) for r in found)


def test_frequent_routes_count_exactly_or_within_their_bound(spark):
    flights = spark.range(60_000).selectExpr("concat('A', int(sqrt(id % 2500))) as origin", "if(id % 10 = 0, null, 'B\t\"/') as dest")
    counts = {r.origin: r["count"] for r in flights.where("dest is not null").groupBy("origin").count().collect()}
    exact = frequent_routes(flights, k=5).collect()
    assert [r.flights for r in exact] == sorted(counts.values(), reverse=True)[:5]
    assert all(counts[r.origin] == r.flights and r.dest == 'B\t"/' for r in exact)
    assert all(abs(counts[r.origin] - r.flights) <= 54_000 * 3.5 / 32 for r in frequent_routes(flights, k=5, tracked=32).collect())


def test_forecasts_know_only_the_past(spark):
    rows = [("CMI", "ORD", DAY + timedelta(d)) for d in range(100) for _ in range(1 if (DAY + timedelta(d)).weekday() == 6 else 4)]
    rows += [("ORD", None, DAY + timedelta(d)) for d in range(0, 70, 7)]
    flights = spark.createDataFrame(rows, "origin string, dest string, flight_date date")
    start = DAY + timedelta(70)
    found = {(r.airport, r.flight_date): r.predicted_movements for r in traffic_forecast(flights, start, days=14).collect()}
    assert set(found) == {(a, start + timedelta(d)) for a in ("CMI", "ORD") for d in range(14)}
    assert all(abs(v - (1 if day.weekday() == 6 else 4)) < 0.5 for (a, day), v in found.items() if a == "CMI")
    past = traffic_forecast(flights.where(flights.flight_date < start), start, days=14)
    assert {(r.airport, r.flight_date): r.predicted_movements for r in past.collect()} == found
    assert traffic_forecast(flights, DAY).count() == 0


def test_like_for_like_delays_equal_a_full_least_squares_fit(spark):
    random.seed(6)
    routes = {"AA": "abcd", "UA": "bcde", "DL": "ef", "ZZ": "xy", "YY": "y", "WN": "q"}
    rows = [(c, "O", random.choice(r), float(random.randrange(90))) for c, r in routes.items() for _ in range(40)]
    found = {r.carrier: r for r in like_for_like_delays(spark.createDataFrame(
        rows + [("AA", "O", "a", None), (None, "O", "a", 1.0)], "carrier string, origin string, dest string, arr_delay double")).collect()}
    assert {c: r.peer_group for c, r in found.items()} == dict(AA="AA", UA="AA", DL="AA", ZZ="YY", YY="YY", WN="WN")
    for group in (["AA", "UA", "DL"], ["YY", "ZZ"], ["WN"]):
        part = [r for r in rows if r[0] in group]
        ends = sorted({r[2] for r in part})
        design = np.array([[r[0] == c for c in group] + [r[2] == e for e in ends] for r in part], float)
        delays = np.array([r[3] for r in part])
        effects = np.linalg.lstsq(design, delays, rcond=None)[0][:len(group)]
        for c, effect in zip(group, effects - effects.mean()):  # all have as many flights
            assert found[c].adjusted_delay == pytest.approx(delays.mean() + effect)
            assert found[c].mean_arr_delay == pytest.approx(np.mean([r[3] for r in part if r[0] == c]))


def test_previous_departures_and_busiest_hours(spark):
    rows = [(1, "AA", "A", DAY, "0900", 5.0), (2, "AA", "A", DAY, "0900", 7.0), (3, "AA", "A", DAY, "0959", None),
            (4, "AA", "A", DAY, "1000", 1.0), (5, "AA", "A", DAY + timedelta(3), "0001", 2.0), (6, "UA", "A", DAY, "2400", 3.0),
            (7, "AA", "A", DAY, "945", 3.0), (8, "AA", None, DAY, "1200", 3.0)]
    flights = spark.createDataFrame(rows, "leg_id long, carrier string, origin string, flight_date date, dep_time string, dep_delay double")
    found = {r.leg_id: (r.prev_date, r.prev_time, r.prev_delay) for r in previous_departures(flights).collect()}
    assert found == {1: (None,) * 3, 2: (None,) * 3, 3: (DAY, "0900", 7.0), 4: (DAY, "0900", 7.0), 5: (DAY, "1000", 1.0), 6: (None,) * 3}
    assert {tuple(r) for r in busiest_hours(flights).collect()} == {("A", DAY, "0900", 3), ("A", DAY + timedelta(3), "0001", 1)}


def test_a_bad_delivery_replaces_nothing(spark):
    # Made-up deliveries: a good one, a later one with a broken line, and one with nothing but a header.
    good = "2027-07-04,1,AA,10,CMI,C,ORD,T,0930,0,0,1030,0,0,0,0"
    lines = (make_lines(spark, [good, good], landed_at=datetime(2027, 7, 6))
             .unionByName(make_lines(spark, [good.replace("AA", "UA"), "broken"], landed_at=datetime(2027, 7, 9)))
             .unionByName(make_lines(spark, ["flight_date,x"], src_file="f2.csv")))
    out = new_output_path(spark, "gate-test")
    flights = gated_ingest(lines, out, max_malformed=0.4).collect()
    assert sorted((r.src_file, r.line_no, r.carrier, r.landed_at) for r in flights) == [
        ("f1.csv", n, "AA", datetime(2027, 7, 6)) for n in (1, 2)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    assert {(r.lines, r.malformed, r.accepted) for r in spark.read.parquet(f"{out}/deliveries").collect()} == {
        (2, 0, True), (2, 1, False), (1, 0, True)}
    assert len(gated_ingest(lines, f"{out}/all", max_malformed=0.5).where("carrier = 'UA'").collect()) == 1
