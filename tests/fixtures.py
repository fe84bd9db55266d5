"""Small hand-built event batches covering the pipeline's edge cases.

The rows are made up for the tests: three players, eight sessions and three
delivery batches.
"""

import datetime as dt

from playlake import schemas


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# (batch, event, player_id, session_id, country, ts, purpose)
EDGE_ROWS = [
    (1, "start", "p1", "s1", "FI", "2016-11-05 10:00:00", "ordinary session"),
    (1, "end", "p1", "s1", None, "2016-11-05 10:30:00", "its end"),
    (1, "start", "p1", "s2", "FI", "2016-11-05 23:50:00", "crosses midnight"),
    (2, "end", "p1", "s2", None, "2016-11-06 00:10:00", "its end, a batch later"),
    (2, "start", "p2", "s3", "IT", "2016-11-06 00:00:00", "open; exactly on a 24-hour cut-off"),
    (2, "start", "p2", "s3", "IT", "2016-11-06 00:00:00", "repeat within a batch"),
    (2, "end", "p2", "s4", None, "2016-11-06 09:00:00", "end arrives before its start"),
    (3, "start", "p2", "s4", "IT", "2016-11-06 08:00:00", "the late start"),
    (3, "end", "p1", "s1", None, "2016-11-07 11:00:00", "known row key with a new time"),
    (3, "end", "p2", "s5", None, "2016-11-06 09:00:00", "no start; same serving key as s4's end"),
    (3, "start", "p3", "s6", "IT", "2017-01-01 00:00:00", "after the anchor, another year"),
    (3, "pause", "p3", "s7", None, "2016-11-06 12:00:00", "unknown event"),
    (3, "start", "p3", "s8", "DE", None, "no timestamp"),
]


def edge_batch(spark, batch):
    rows = [(c, e, p, s, ts(t)) for b, e, p, s, c, t, _ in EDGE_ROWS if b == batch]
    return spark.createDataFrame(rows, schemas.LANDING_EVENT)


def edge_batches(spark):
    return [edge_batch(spark, b) for b in (1, 2, 3)]
