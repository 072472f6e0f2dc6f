"""Property tests: the current-row choice equals a brute-force choice on random tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from perigee.operators.versions import latest_versions
from perigee.schemas import PAYLOAD, VERSIONED

DAYS = [dt.date(2026, 5, 19), dt.date(2026, 5, 20)]
FEEDS = [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]

row = st.tuples(
    st.sampled_from(["1", "2", " 2", ""]),
    st.sampled_from([None, "a", "B", "é"]),
    st.sampled_from([0.0, 0.5]),
    st.sampled_from([0.0, 1.5]),
    st.sampled_from([0, 1]),
    st.sampled_from(DAYS),
    st.sampled_from([0.0, 10.0]),
    st.sampled_from([0.0, 7.0, 3.0]),
    st.sampled_from([None, "Earth", "Mars"]),
    st.sampled_from([10, 20]),
    st.sampled_from(FEEDS),
)


def _full(r):
    neo, name, dmin, dmax, flag, day, vel, miss, body, version, feed = r
    stamp = dt.datetime(2027, 1, 1) + dt.timedelta(seconds=version)
    return (neo, name, dmin, dmax, flag, day, vel, miss, body, stamp, version, feed, day.year * 100 + day.month)


def _rank(r):
    d = dict(zip(VERSIONED.fieldNames(), r))
    return (d["_version"], d["feed_date"], *[(d[c] is not None, d[c] if d[c] is not None else 0) for c in PAYLOAD])


def _brute(rows):
    best = {}
    for r in rows:
        k = (r[0], r[5])
        if k not in best or _rank(r) > _rank(best[k]):
            best[k] = r
    return sorted(best.values(), key=lambda r: (r[0], r[5]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_current_rows_match_brute_force(spark, rows, parts):
    full = [_full(r) for r in rows]
    df = spark.createDataFrame(full, VERSIONED).repartition(parts)
    got = sorted((tuple(r) for r in latest_versions(df).collect()), key=lambda r: (r[0], r[5]))
    expected = _brute(full)
    assert [r[:9] + r[10:] for r in got] == [r[:9] + r[10:] for r in expected]
