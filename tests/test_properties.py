"""Properties of bars over generated ticks: OHLCV laws, volume totals, independence from partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickbars.operators import bars as B

T0 = dt.datetime(2026, 3, 2)

# Generated ticks, made up for the test: few symbols (one with a trailing space),
# times within a few minutes so windows hold several ticks and many ties.
tick = st.tuples(
    st.sampled_from(["A", "a", "A ", "日経"]),
    st.one_of(st.none(), st.floats(min_value=0.01, max_value=1e6, allow_nan=False)),
    st.integers(min_value=0, max_value=300_000).map(lambda ms: T0 + dt.timedelta(milliseconds=ms)),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 100.0, 0.5, 2.25])),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(tick, min_size=1, max_size=60))
def test_bar_laws_and_partition_independence(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, price double, event_time timestamp, volume double")
    base = sorted(map(tuple, B.ohlcv(df, "1 minute").collect()), key=repr)
    for ts, sym, o, h, l, c, v in base:
        if h is None:
            assert o is None and l is None and c is None
        else:
            assert l <= o <= h and l <= c <= h
    vols = [r[3] for r in rows if r[3] is not None]
    assert abs(sum(b[6] or 0.0 for b in base) - sum(vols)) <= 1e-9 * max(1.0, sum(vols))
    assert sorted(map(tuple, B.ohlcv(df.repartition(5), "1 minute").collect()), key=repr) == base
    hourly = B.ohlcv(df, "1 hour").collect()
    assert len(hourly) == len({(r[0], T0.replace(minute=0)) for r in rows})


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(tick, min_size=1, max_size=40))
def test_rollup_of_minute_bars_equals_bars_of_the_hour(spark, rows):
    priced = [r for r in rows if r[1] is not None and r[3] is not None]
    if not priced:
        return
    df = spark.createDataFrame(priced, "symbol string, price double, event_time timestamp, volume double")
    minute = B.in_table_order(B.ohlcv(df, "1 minute"))
    rolled = sorted(map(tuple, B.rollup_bars(minute, "1 hour").collect()), key=repr)
    direct = sorted(map(tuple, B.ohlcv(df, "1 hour").collect()), key=repr)
    assert [r[:6] for r in rolled] == [r[:6] for r in direct]
    for a, b in zip(rolled, direct):
        assert abs(a[6] - b[6]) <= 1e-9 * max(1.0, abs(b[6]))
