"""The inbound-flight join against a brute-force statement of its rule, on random made-up flights.

Random arrivals and departures on two routes (with actual times far ahead
of or behind schedule, missing actual times and ties) are linked by the
Spark plan and by a direct Python search over all pairs; both must agree,
and every departure must appear exactly once.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators.linking import previous_flight

BASE = dt.datetime(2025, 3, 1)
SCHEMA = ("hub string, flight_date date, scheduled timestamp_ntz, actual timestamp_ntz, flight_num string, "
          "airline string, origin string, destination string, arrival boolean, cargo boolean")

minute = st.integers(min_value=0, max_value=60 * 24 * 12)
offset = st.one_of(st.none(), st.integers(min_value=-12000, max_value=12000))
arrival = st.tuples(minute, offset, st.sampled_from(["XXX", "YYY"]), st.integers(0, 3))
departure = st.tuples(minute, st.sampled_from(["XXX", "YYY"]))


def _rows(arrivals, departures):
    rows = []
    for i, (m, off, port, num) in enumerate(arrivals):
        s = BASE + dt.timedelta(minutes=m)
        a = None if off is None else s + dt.timedelta(minutes=off)
        rows.append(("H", s.date(), s, a, f"AB {num}", "AB", port, "H", True, False))
    for j, (m, port) in enumerate(departures):
        s = BASE + dt.timedelta(minutes=m)
        rows.append(("H", s.date(), s, None, f"AB {900 + j}", "AB", "H", port, False, False))
    return rows


def _brute(rows, lo=15.0, hi=10800.0):
    out = {}
    arrs = [r for r in rows if r[8]]
    for d in (r for r in rows if not r[8]):
        best = None
        for a in arrs:
            if a[6] != d[7]:
                continue
            gap = (d[2] - a[2]).total_seconds() / 60
            if not lo <= gap <= hi:
                continue
            if a[3] is not None and not lo <= (d[2] - a[3]).total_seconds() / 60 <= hi:
                continue
            key = (a[2], a[4], a[3] is not None, a[3] or BASE)
            if best is None or key > best[0]:
                best = (key, a)
        out[d[4]] = None if best is None else (best[1][4], best[1][2], best[1][3])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(arrival, min_size=0, max_size=25), st.lists(departure, min_size=1, max_size=8))
def test_matches_brute_force(spark, arrivals, departures):
    rows = _rows(arrivals, departures)
    linked = previous_flight(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["flight_num"] for r in linked) == sorted(f"AB {900 + j}" for j in range(len(departures)))
    got = {r["flight_num"]: (None if r["scheduled_arrival"] is None else
                             (r["arrival_flight_num"], r["scheduled_arrival"], r["actual_arrival"]))
           for r in linked}
    assert got == _brute(rows)
