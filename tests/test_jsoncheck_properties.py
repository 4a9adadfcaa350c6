"""Property test: the strict check agrees with plain Python on generated payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from msgwindows.sources.typed import checked
from tests import brute
from tests.test_jsoncheck import BASE, EVENT_SCHEMA

FIELDS = [name for name, _ in brute.EVENT_FIELDS]
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(min_value=-(2**70), max_value=2**70)
    | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=6)


@st.composite
def payloads(draw):
    doc = dict(BASE)
    for _ in range(draw(st.integers(0, 3))):
        action = draw(st.sampled_from(["drop", "set", "extra"]))
        name = draw(st.sampled_from(FIELDS))
        if action == "drop":
            doc.pop(name, None)
        elif action == "set":
            doc[name] = draw(JSON_VALUES)
        else:
            doc[draw(st.text(min_size=1, max_size=4))] = draw(JSON_VALUES)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 0, 2])))
    tail = draw(st.sampled_from(["", " ", "\n", "}", " x", "]"]))
    return (text + tail).encode("utf-8")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=50, max_size=80))
def test_check_agrees_with_python(spark, batch):
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(batch)], "message_id string, payload binary")
    got = {r.message_id: r._valid for r in checked(df, EVENT_SCHEMA, keep=("message_id",)).collect()}
    for i, p in enumerate(batch):
        assert got[str(i)] == brute.payload_ok(p, brute.EVENT_FIELDS), p[:200]
