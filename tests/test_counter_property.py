"""The two-level floored counter equals a plain step-by-step fold on random sequences."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.operators.webhooks import floored_counter

events = st.lists(st.tuples(st.integers(0, 2), st.sampled_from([-1, 0, 1]), st.integers(0, 180)),
                  min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(seqs=events, start=st.integers(0, 3))
def test_floored_counter_matches_fold(spark, seqs, start):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=m * 7), c, s) for i, (c, s, m) in enumerate(seqs)]
    steps = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, contact_id long, step int")
    contacts = spark.createDataFrame([(0, [(21, str(start))]), (1, [(21, "abc")]), (2, [])],
                                     "contact_id long, fields array<struct<field:int,value:string>>")
    want = {}
    for i, t, c, s in sorted(rows, key=lambda r: (r[1], r[0])):
        value, n = want.get(c, ({0: start, 1: 0, 2: 0}[c], 0))
        want[c] = (max(0, value + s), n + (s != 0))
    got = {r.contact_id: (r.value, r.steps) for r in floored_counter(steps, contacts).collect()}
    assert got == want
