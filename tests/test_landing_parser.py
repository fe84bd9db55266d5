"""The landing-line parser agrees with a plain Python parser on generated lines."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlake.sources.landing import parse_lines

FIELDS = ["country", "event", "player_id", "session_id", "ts"]

# Made-up event times in the forms clients send, plus invalid ones.
times = st.one_of(
    st.builds(
        lambda d, sep, frac, zone: d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac + zone,
        st.datetimes(min_value=dt.datetime(2016, 1, 1), max_value=dt.datetime(2017, 12, 31)),
        st.sampled_from(["T", " "]),
        st.sampled_from(["", ".1", ".123", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:30", "z"]),
    ),
    st.sampled_from(["nope", "2016-02-30 10:00:00", "2016-13-01T00:00:00Z", "2016-10-01", ""]),
    st.none(),
)
texts = st.one_of(st.none(), st.sampled_from(["IT", " it", "IT​", "start", "end", "", "pé", "a\u2028b", "a\x85b"]))


@st.composite
def lines(draw):
    values = {k: draw(texts) for k in FIELDS[:4]}
    values["ts"] = draw(times)
    keys = draw(st.permutations(FIELDS))
    present = [k for k in keys if draw(st.booleans()) or k == "ts"]
    obj = {k: values[k] for k in present}
    if draw(st.booleans()):
        obj["extra"] = {"nested": [1, 2]}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.sampled_from(["whole", "whole", "whole", "cut", "array", "trailing", "two", "padded", "single quotes", "not a number", "spaces"]))
    if cut == "cut":
        text = text[: max(1, len(text) // 2)]
    elif cut == "array":
        text = "[" + text + "]"
    elif cut == "trailing":
        text = text + " junk"
    elif cut == "two":
        text = text + text
    elif cut == "padded":
        text = "  " + text + "\t"
    elif cut == "single quotes":
        text = "{'event': 'start'}"
    elif cut == "not a number":
        text = '{"event": "start", "extra": NaN}'
    elif cut == "spaces":
        text = "   "
    return text


EVENT_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:]{8}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _refuse(constant: str):
    raise ValueError(constant)


def _expected(line: str):
    try:
        obj = json.loads(line, parse_constant=_refuse)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 5
    ts = obj.get("ts")
    parsed = None
    if isinstance(ts, str) and re.fullmatch(EVENT_TIME, ts):
        text = ts.replace(" ", "T")
        if not re.search(r"(Z|[+-]\d{2}:\d{2})$", text):
            text += "+00:00"
        try:
            parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            parsed = None
    return tuple(obj.get(k) if isinstance(obj.get(k), str) or obj.get(k) is None else None
                 for k in FIELDS[:4]) + (parsed,)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=st.lists(lines(), min_size=1, max_size=30))
def test_parser_matches_python(spark, batch):
    rows = [(i, "f", line) for i, line in enumerate(batch)]
    df = spark.createDataFrame(rows, "line_id bigint, landing_file string, line string")
    got = {r["line_id"]: tuple(r[k] for k in FIELDS) for r in parse_lines(df, "line").collect()}
    want = {i: _expected(line) for i, line in enumerate(batch) if line}
    assert got == want


def test_nothing_may_follow_the_time(spark):
    times = ["2016-09-05T10:00:00Z", "2016-09-05T10:00:00Z\\n", "2016-09-05T10:00:00\\n", "2016-09-05T10:00:00 "]
    rows = [(k, "f", f'{{"ts": "{time}"}}') for k, time in enumerate(times)]
    lines = spark.createDataFrame(rows, "line_id bigint, landing_file string, line string")
    parsed = parse_lines(lines, "line").where("ts is not null").collect()
    assert [row["line_id"] for row in parsed] == [0]
