"""Decoding agrees with a plain-Python statement of the rules on random messages."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetcrumbs.sources.messages import breadcrumb_decode

INT_FIELDS = ("EVENT_NO_TRIP", "VEHICLE_ID", "ACT_TIME")
NUM_FIELDS = ("METERS", "GPS_LATITUDE", "GPS_LONGITUDE", "GPS_HDOP")
ALL_FIELDS = INT_FIELDS + ("OPD_DATE",) + NUM_FIELDS

VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["09JAN2023:00:00:00", "x", "12", "1.5", ""]))
MESSAGE = st.one_of(
    st.dictionaries(st.sampled_from(ALL_FIELDS + ("EVENT_NO_STOP", "act_time")), VALUES, max_size=9)
    .map(json.dumps),
    st.sampled_from(["", "[]", "not json", '{"EVENT_NO_TRIP": 1', "[{\"A\": 1}]", "null"]))


def reference_decode(text: str):
    """The rules as plain Python: one JSON object, known keys null or of their type."""
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for key in ALL_FIELDS:
        v = obj.get(key)
        if v is None:
            out[key] = None
        elif key in INT_FIELDS:
            if isinstance(v, bool) or not isinstance(v, int):
                return None
            out[key] = v
        elif key == "OPD_DATE":
            if not isinstance(v, str):
                return None
            out[key] = v
        else:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return None
            out[key] = float(v)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(MESSAGE, min_size=1, max_size=25))
def test_decode_matches_reference(spark, texts):
    # Made-up message texts.
    t0 = dt.datetime(2023, 1, 10, 9)
    msgs = spark.createDataFrame([(i, t0, v) for i, v in enumerate(texts)],
                                 "ingest_seq long, arrival_ts timestamp, value string")
    got = {r.ingest_seq: {k: r[k] for k in ALL_FIELDS} for r in breadcrumb_decode(msgs).collect()}
    want = {i: d for i, d in ((i, reference_decode(v)) for i, v in enumerate(texts)) if d is not None}
    assert got == want
