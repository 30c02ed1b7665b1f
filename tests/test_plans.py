"""Physical plans: no Python evaluation, no cartesian products, pushed-down
scans and the expected top-k operators."""

import pytest

from flightlens.plans import lines, punctuality, traffic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(traffic.top_airports(spark, small_dir))
    assert "ReadSchema: struct<leg_id:bigint,origin:string,dest:string,loaded_at:timestamp>" in plan


def test_top_n_plans_as_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(punctuality.top_ontime_carriers(spark, small_dir))


def test_top_n_per_group_plans_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in _plan(punctuality.top_carriers_by_origin(spark, small_dir))


def test_copies_are_reduced_before_the_shuffle(spark, small_dir):
    # On input with many splits each task keeps one copy per key before the
    # exchange, so a key copied many times never lands whole in one task.
    from flightlens.operators.dedupe import flights
    legs = spark.read.parquet(f"{small_dir}/flight_legs.parquet").repartition(8)
    plan = _plan(flights(legs).groupBy("origin").count())
    partial = plan.index("WindowGroupLimit [leg_id")
    assert "Partial" in plan[partial:plan.index("\n", partial)] or \
        plan.count("WindowGroupLimit [leg_id") == 2


def test_upsert_computes_the_new_rows_once(spark, small_dir):
    from flightlens.sources.keyed import upsert
    board = spark.read.parquet(f"{small_dir}/origin_carrier_board.parquet")
    assert _plan(upsert(board.limit(0), board, ["origin", "carrier"])).count("FileScan") == 1


def test_whole_legs_are_compared_only_if_repeated(spark, small_dir):
    from flightlens.operators.dedupe import latest_whole_legs
    plan = _plan(latest_whole_legs(spark.read.parquet(f"{small_dir}/flight_legs.parquet")))
    assert "LeftSemi" in plan[plan.index("WindowGroupLimit"):]


def test_a_line_is_split_once(spark, small_dir):
    plan = _plan(lines.parse_flight_lines(spark, small_dir))
    assert plan.count("split(line") == 1
