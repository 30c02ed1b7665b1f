"""Properties on random small flight tables, checked against brute force."""

import math
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlens.operators import traffic

# Made-up codes, including a lower-case variant and a padded code.
CODES = ["AAA", "BBB", "CCC", "DDD", "aaa", "AAA "]
TIMES = ["0700", "1159", "1200", "1800", "2400", "0945", "945", None]
DAY0 = date(2028, 2, 27)

SCHEMA = ("leg_id long, flight_date date, carrier string, origin string, dest string, "
          "dep_time string, dep_delay double, leg_delay double, arr_delay double")

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 4).map(lambda d: DAY0 + timedelta(days=d))),
    st.sampled_from(["AA", "UA", None]),
    st.one_of(st.none(), st.sampled_from(CODES)),
    st.one_of(st.none(), st.sampled_from(CODES)),
    st.sampled_from(TIMES),
    st.one_of(st.none(), st.integers(-5, 5).map(float)),
)
tables = st.lists(row, min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i, d, c, o, t, tm, delay, delay, delay) for i, (d, c, o, t, tm, delay)
            in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _movements(rows):
    counts = {}
    for _, _, o, d, _, _ in rows:
        for a in (o, d):
            if a is not None:
                counts[a] = counts.get(a, 0) + 1
    return counts


@SETTINGS
@given(rows=tables)
def test_movements_and_concentration(spark, rows):
    df = _frame(spark, rows)
    counts = _movements(rows)
    got = {r.airport: r.movements for r in traffic.top_airports(df).collect()}
    assert got == counts
    both = sum(1 for r in rows if r[2] is not None and r[3] is not None)
    one = sum(1 for r in rows if (r[2] is None) != (r[3] is None))
    assert sum(got.values()) == 2 * both + one
    summary = traffic.traffic_concentration(df).collect()
    if not counts:
        assert summary == []
        return
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    cut = math.floor(len(ranked) * 0.2)
    s = summary[0]
    assert s.top_movements == sum(v for _, v in ranked[:cut])
    assert s.total_movements == sum(counts.values())
    assert abs(s.top_share + s.rest_share - 1.0) < 1e-12


def _legs(rows):
    firsts, seconds = [], []
    for i, (d, _, o, dest, tm, delay) in enumerate(rows):
        if d is None or o is None or dest is None or tm is None or len(tm) != 4:
            continue
        hour = int(tm[:2])
        if hour > 24:
            continue
        if hour < 12:
            firsts.append((o, dest, d, tm))
        elif delay is not None:
            seconds.append((o, dest, d, tm, delay))
    return firsts, seconds
