"""Row key of a raw event."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(event="event", session_id="session_id") -> Column:
    """``<event>-<session_id>``; NULL parts are skipped, so both NULL gives ''.

    The key holds neither the time nor the player: a second event of the same
    kind for a session is treated as the same row.
    """
    return F.concat_ws("-", event, session_id)
