"""Reference SQL for the jobs in :mod:`playlake.plans.queries`.

Each constant states, in plain DuckDB SQL over the folder's tables (one view
per table name), what a job returns.  The tests run both and compare.  SQL
containing ``{audit}`` depends on the audit time; the tests substitute a
fixed timestamp literal for it.  Timestamps are compared as UTC instants.
"""

# Landed events with a time, folded per (player_id, session_id).
_LANDED_SESSIONS = """
landed_rows AS (
  SELECT country, player_id, session_id,
         CASE WHEN event = 'start' THEN ts END AS start_ts,
         CASE WHEN event = 'end' THEN ts END AS end_ts,
         CASE WHEN event = 'start' THEN 0 ELSE 1 END AS session_status,
         CAST(timezone('UTC', ts) AS DATE) AS EVENT_DATE
  FROM session_events WHERE ts IS NOT NULL),
landed_sessions AS (
  SELECT max(country) AS country, player_id, session_id, min(start_ts) AS start_ts,
         max(end_ts) AS end_ts, CAST(max(session_status) AS INTEGER) AS session_status,
         {audit} AS DL_INSERT_TS, {audit} AS DL_UPDATE_TS, max(EVENT_DATE) AS EVENT_DATE
  FROM landed_rows GROUP BY player_id, session_id)
"""

# Every raw event folded per (player_id, session_id).
_RAW_SESSIONS = """
raw_rows AS (
  SELECT country, player_id, session_id,
         CASE WHEN event = 'start' THEN ts END AS start_ts,
         CASE WHEN event = 'end' THEN ts END AS end_ts,
         CASE WHEN event = 'start' THEN 0 ELSE 1 END AS session_status,
         CAST(timezone('UTC', ts) AS DATE) AS EVENT_DATE
  FROM raw_session_events),
raw_sessions AS (
  SELECT max(country) AS country, player_id, session_id, min(start_ts) AS start_ts,
         max(end_ts) AS end_ts, CAST(max(session_status) AS INTEGER) AS session_status,
         {audit} AS DL_INSERT_TS, {audit} AS DL_UPDATE_TS, max(EVENT_DATE) AS EVENT_DATE
  FROM raw_rows GROUP BY player_id, session_id)
"""

# The session merge: match on session id when the incoming date is not older.
_SESSION_MERGE = (
    "WITH "
    + _LANDED_SESSIONS
    + """,
target AS (SELECT *, row_number() OVER () AS rid FROM player_sessions),
pairs AS (
  SELECT t.rid, i.* FROM target t JOIN landed_sessions i
  ON t.session_id = i.session_id AND i.EVENT_DATE >= t.EVENT_DATE),
merged AS (
  SELECT {country} AS country, t.player_id, t.session_id, {start_ts} AS start_ts, p.end_ts,
         p.session_status, t.DL_INSERT_TS, p.DL_UPDATE_TS, p.EVENT_DATE
  FROM target t JOIN pairs p ON t.rid = p.rid
  UNION ALL
  SELECT country, player_id, session_id, start_ts, end_ts, session_status, DL_INSERT_TS,
         DL_UPDATE_TS, EVENT_DATE
  FROM target WHERE rid NOT IN (SELECT rid FROM pairs)
  UNION ALL
  SELECT i.* FROM landed_sessions i
  WHERE NOT EXISTS (SELECT 1 FROM player_sessions t
                    WHERE t.session_id = i.session_id AND i.EVENT_DATE >= t.EVENT_DATE))
"""
)

_PLAIN = {"country": "t.country", "start_ts": "t.start_ts"}
_FILLED = {"country": "coalesce(t.country, p.country)", "start_ts": "coalesce(t.start_ts, p.start_ts)"}


def _merge(fill: bool) -> str:
    cols = _FILLED if fill else _PLAIN
    return _SESSION_MERGE.replace("{country}", cols["country"]).replace("{start_ts}", cols["start_ts"])


def _top(source: str, column: str, value: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {value} DESC, {column} ASC NULLS FIRST) AS INTEGER) AS rank,
       {column}, {value}
FROM (SELECT {column}, CAST(sum(session_status) AS BIGINT) AS {value} FROM {source} GROUP BY {column})
ORDER BY {value} DESC, {column} ASC NULLS FIRST LIMIT 10
"""


def _started_in_year(source: str, year: int = 2016) -> str:
    return f"""
SELECT country, CAST(count(*) AS BIGINT) AS started_sessions_per_country FROM {source}
WHERE start_ts >= TIMESTAMPTZ '{year}-01-01 00:00:00+00' AND start_ts < TIMESTAMPTZ '{year + 1}-01-01 00:00:00+00'
GROUP BY country
"""


SESSION_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS sessions FROM player_sessions"

COMPLETED_PER_COUNTRY_SQL = """
SELECT country, CAST(sum(session_status) AS BIGINT) AS completed_sessions_per_country
FROM player_sessions GROUP BY country
"""

COMPLETED_PER_PLAYER_SQL = """
SELECT player_id, CAST(sum(session_status) AS BIGINT) AS completed_sessions_per_player
FROM player_sessions GROUP BY player_id
"""

STARTED_PER_COUNTRY_IN_YEAR_SQL = _started_in_year("player_sessions")

TOP_COUNTRIES_SQL = _top("player_sessions", "country", "completed_sessions_per_country")

TOP_PLAYERS_SQL = _top("player_sessions", "player_id", "completed_sessions_per_player")

TOP_COUNTRY_IN_YEAR_SQL = f"""
SELECT country FROM ({_started_in_year("player_sessions")})
ORDER BY started_sessions_per_country DESC, country ASC NULLS FIRST LIMIT 1
"""

INSIGHTS_REPORT_SQL = f"""
SELECT 'sessions' AS question, 1 AS rank, CAST(NULL AS VARCHAR) AS label,
       CAST(count(*) AS BIGINT) AS value FROM player_sessions
UNION ALL
SELECT 'completed_per_country', rank, country, completed_sessions_per_country
FROM ({_top("player_sessions", "country", "completed_sessions_per_country")})
UNION ALL
SELECT 'completed_per_player', rank, player_id, completed_sessions_per_player
FROM ({_top("player_sessions", "player_id", "completed_sessions_per_player")})
UNION ALL
SELECT * FROM (
  SELECT 'top_started_country', 1, country, started_sessions_per_country
  FROM ({_started_in_year("player_sessions")})
  ORDER BY started_sessions_per_country DESC, country ASC NULLS FIRST LIMIT 1)
"""

TOP_COUNTRIES_FROM_LANDING_SQL = (
    "WITH " + _LANDED_SESSIONS + _top("landed_sessions", "country", "completed_sessions_per_country")
).replace("{audit}", "CAST(NULL AS TIMESTAMPTZ)")

SESSION_MERGE_SQL = _merge(False) + "SELECT * FROM merged"

SESSION_MERGE_FILL_SQL = _merge(True) + "SELECT * FROM merged"

TOP_COUNTRIES_AFTER_MERGE_SQL = (
    _merge(False) + _top("merged", "country", "completed_sessions_per_country")
).replace("{audit}", "CAST(NULL AS TIMESTAMPTZ)")

STARTED_PER_COUNTRY_AFTER_MERGE_SQL = (_merge(True) + _started_in_year("merged")).replace(
    "{audit}", "CAST(NULL AS TIMESTAMPTZ)"
)

SESSION_MERGE_COUNTS_SQL = (
    _merge(False)
    + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM player_sessions) AS target_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM landed_sessions) AS incoming_rows,
       (SELECT CAST(count(DISTINCT rid) AS BIGINT) FROM pairs) AS rows_updated,
       (SELECT CAST(count(*) AS BIGINT) FROM landed_sessions i
        WHERE NOT EXISTS (SELECT 1 FROM player_sessions t
                          WHERE t.session_id = i.session_id AND i.EVENT_DATE >= t.EVENT_DATE)) AS rows_inserted,
       (SELECT CAST(count(*) AS BIGINT) FROM merged) AS rows_after
"""
).replace("{audit}", "CAST(NULL AS TIMESTAMPTZ)")

UPDATE_ONLY_MERGE_SQL = (
    "WITH "
    + _LANDED_SESSIONS
    + """,
target AS (SELECT *, row_number() OVER () AS rid FROM player_sessions)
SELECT i.country, i.player_id, i.session_id, i.start_ts, i.end_ts, i.session_status,
       t.DL_INSERT_TS, i.DL_UPDATE_TS, i.EVENT_DATE
FROM target t JOIN landed_sessions i ON t.session_id = i.session_id
UNION ALL
SELECT country, player_id, session_id, start_ts, end_ts, session_status, DL_INSERT_TS, DL_UPDATE_TS, EVENT_DATE
FROM target t WHERE NOT EXISTS (SELECT 1 FROM landed_sessions i WHERE i.session_id = t.session_id)
"""
)


def _kind_merge(kind: str) -> str:
    if kind == "start":
        matched = (
            "p.country AS country, t.player_id, t.session_id, p.start_ts AS start_ts, t.end_ts, "
            "t.session_status"
        )
    else:
        matched = (
            "t.country, t.player_id, t.session_id, t.start_ts, p.end_ts AS end_ts, "
            "CAST(1 AS INTEGER) AS session_status"
        )
    return f"""
WITH incoming AS (
  SELECT max(country) AS country, player_id, session_id,
         {"min(ts)" if kind == "start" else "CAST(NULL AS TIMESTAMPTZ)"} AS start_ts,
         {"max(ts)" if kind == "end" else "CAST(NULL AS TIMESTAMPTZ)"} AS end_ts,
         CAST({0 if kind == "start" else 1} AS INTEGER) AS session_status,
         {{audit}} AS DL_INSERT_TS, {{audit}} AS DL_UPDATE_TS,
         max(CAST(timezone('UTC', ts) AS DATE)) AS EVENT_DATE
  FROM session_events WHERE event = '{kind}' AND ts IS NOT NULL GROUP BY player_id, session_id),
target AS (SELECT *, row_number() OVER () AS rid FROM player_sessions),
pairs AS (SELECT t.rid, i.* FROM target t JOIN incoming i ON t.session_id = i.session_id)
SELECT {matched}, t.DL_INSERT_TS, p.DL_UPDATE_TS AS DL_UPDATE_TS, t.EVENT_DATE
FROM target t JOIN pairs p ON t.rid = p.rid
UNION ALL
SELECT country, player_id, session_id, start_ts, end_ts, session_status, DL_INSERT_TS, DL_UPDATE_TS, EVENT_DATE
FROM target WHERE rid NOT IN (SELECT rid FROM pairs)
UNION ALL
SELECT * FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM player_sessions t WHERE t.session_id = i.session_id)
"""


START_EVENTS_MERGE_SQL = _kind_merge("start")
END_EVENTS_MERGE_SQL = _kind_merge("end")

OVERWRITTEN_SESSIONS_SQL = """
SELECT country, player_id, session_id, start_ts, end_ts, session_status, EVENT_DATE
FROM player_sessions WHERE session_status = 1
"""

SCANNED_SESSIONS_SQL = "SELECT * FROM player_sessions"

# Raw events: enrichment, one date, distinct dates.
_ENRICHED = """
enriched AS (
  SELECT country, event, player_id, session_id, ts, {audit} AS DL_INSERT_TS, {audit} AS DL_UPDATE_TS,
         CAST(timezone('UTC', ts) AS DATE) AS EVENT_DATE, concat_ws('-', event, session_id) AS UNIQUE_ID_ROW
  FROM session_events)
"""

ENRICHED_EVENTS_SQL = "WITH " + _ENRICHED + "SELECT * FROM enriched"

CONFORMED_EVENTS_SQL = """
SELECT country, event, player_id, session_id, ts, CAST(NULL AS TIMESTAMPTZ) AS DL_INSERT_TS,
       CAST(NULL AS TIMESTAMPTZ) AS DL_UPDATE_TS, CAST(NULL AS DATE) AS EVENT_DATE,
       CAST(NULL AS VARCHAR) AS UNIQUE_ID_ROW
FROM session_events
"""

EVENTS_ON_DATE_SQL = "SELECT * FROM raw_session_events WHERE EVENT_DATE = DATE '2016-09-20'"

DISTINCT_EVENT_DATES_SQL = """
SELECT DISTINCT strftime(EVENT_DATE, '%Y-%m-%d') AS event_date FROM raw_session_events
WHERE EVENT_DATE IS NOT NULL ORDER BY event_date
"""


def _load(where: str = "") -> str:
    return (
        "WITH "
        + _ENRICHED
        + f""",
candidates AS (SELECT * FROM enriched WHERE EVENT_DATE IS NOT NULL {where}),
firsts AS (
  SELECT UNIQUE_ID_ROW, min(EVENT_DATE) AS first_date FROM candidates GROUP BY UNIQUE_ID_ROW
  HAVING UNIQUE_ID_ROW NOT IN (SELECT UNIQUE_ID_ROW FROM raw_session_events)),
inserted AS (
  SELECT c.* FROM candidates c JOIN firsts f
  ON c.UNIQUE_ID_ROW = f.UNIQUE_ID_ROW AND c.EVENT_DATE = f.first_date)
"""
    )


LOADED_RAW_SQL = _load() + "SELECT * FROM raw_session_events UNION ALL SELECT * FROM inserted"

BACKFILLED_RAW_SQL = (
    _load("AND EVENT_DATE BETWEEN DATE '2016-10-01' AND DATE '2016-10-31'")
    + "SELECT * FROM raw_session_events UNION ALL SELECT * FROM inserted"
)

DEBUG_LOADED_RAW_SQL = (
    _load(
        "AND EVENT_DATE IN (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS d FROM session_events "
        "WHERE ts IS NOT NULL ORDER BY d LIMIT 3 OFFSET 4)"
    )
    + "SELECT * FROM raw_session_events UNION ALL SELECT * FROM inserted"
)

RAW_LOAD_COUNTS_SQL = (
    _load()
    + """
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count_if(ts IS NULL) AS BIGINT) AS rows_null_date,
       (SELECT CAST(count(*) AS BIGINT) FROM inserted) AS rows_inserted,
       CAST(count(*) - count_if(ts IS NULL) - (SELECT count(*) FROM inserted) AS BIGINT) AS rows_skipped
FROM session_events
"""
).replace("{audit}", "CAST(NULL AS TIMESTAMPTZ)")

INSERT_ONLY_MERGE_SQL = (
    "WITH "
    + _ENRICHED
    + """
SELECT * FROM raw_session_events
UNION ALL
SELECT * FROM enriched WHERE UNIQUE_ID_ROW NOT IN (SELECT UNIQUE_ID_ROW FROM raw_session_events)
"""
)

WRITTEN_RAW_SQL = "WITH " + _ENRICHED + "SELECT * FROM enriched WHERE EVENT_DATE IS NOT NULL"

REGISTERED_PARTITION_COUNTS_SQL = """
SELECT 'lake.raw_session_events' AS table_name, EVENT_DATE, CAST(count(*) AS BIGINT) AS row_count
FROM raw_session_events GROUP BY EVENT_DATE
UNION ALL
SELECT 'lake.player_sessions' AS table_name, EVENT_DATE, CAST(count(*) AS BIGINT) AS row_count
FROM player_sessions GROUP BY EVENT_DATE
"""

SESSION_COLUMNS_SQL = """
SELECT country, player_id, session_id,
       CASE WHEN event = 'start' THEN ts END AS start_ts,
       CASE WHEN event = 'end' THEN ts END AS end_ts,
       CAST(CASE WHEN event = 'start' THEN 0 ELSE 1 END AS INTEGER) AS session_status,
       {audit} AS DL_INSERT_TS, {audit} AS DL_UPDATE_TS, CAST(timezone('UTC', ts) AS DATE) AS EVENT_DATE
FROM raw_session_events
"""

RAW_SESSIONS_SQL = "WITH " + _RAW_SESSIONS + "SELECT * FROM raw_sessions"

LANDED_SESSIONS_SQL = "WITH " + _LANDED_SESSIONS + "SELECT * FROM landed_sessions"


def _feed(kind: str) -> str:
    return f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, country, {{audit}} AS cs_insert_ts,
       player_id, session_id, ts
FROM raw_session_events WHERE event = '{kind}'
"""


START_FEED_SQL = _feed("start")
END_FEED_SQL = _feed("end")

LANDING_QUALITY_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(ts IS NULL) AS BIGINT) AS null_ts,
       CAST(count_if(event IS NULL OR event NOT IN ('start', 'end')) AS BIGINT) AS odd_event,
       CAST(count_if(session_id IS NULL) AS BIGINT) AS null_session,
       CAST(count_if(player_id IS NULL) AS BIGINT) AS null_player,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT country, event, player_id, session_id, ts
                                              FROM session_events)) AS BIGINT) AS repeated
FROM session_events
"""

PARSED_LANDING_LINES_SQL = r"""
WITH objects AS (
  SELECT line_id, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM landing_lines WHERE NOT regexp_full_match(line, '\s*')),
fields AS (
  SELECT line_id,
         CASE WHEN is_object THEN json_extract_string(line, '$.country') END AS country,
         CASE WHEN is_object THEN json_extract_string(line, '$.event') END AS event,
         CASE WHEN is_object THEN json_extract_string(line, '$.player_id') END AS player_id,
         CASE WHEN is_object THEN json_extract_string(line, '$.session_id') END AS session_id,
         CASE WHEN is_object THEN json_extract_string(line, '$.ts') END AS ts_text
  FROM objects)
SELECT line_id, country, event, player_id, session_id,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text
                               ELSE ts_text || 'Z' END AS TIMESTAMPTZ) END AS ts
FROM fields
"""


# Serving tables.
def _ms(col: str) -> str:
    return f"timezone('UTC', make_timestamp(epoch_us({col}) // 1000 * 1000))"


_STARTED_UPSERT_TEMPLATE = f"""
WITH incoming AS (
  SELECT country, max(player_id) AS player_id, session_id, ts_ms AS ts,
         CAST(timezone('UTC', ts_ms) AS DATE) AS event_date, {{audit}} AS cs_insert_ts
  FROM (SELECT *, {_ms("ts")} AS ts_ms FROM {{source}}
        WHERE event = 'start' AND ts IS NOT NULL AND session_id IS NOT NULL AND country IS NOT NULL)
  GROUP BY session_id, ts_ms, country),
upserted AS (
  SELECT * FROM {{target}} s
  WHERE NOT EXISTS (SELECT 1 FROM incoming i
                    WHERE i.session_id = s.session_id AND i.ts = s.ts AND i.country = s.country)
  UNION ALL SELECT * FROM incoming)
"""

_COMPLETED_UPSERT_TEMPLATE = f"""
WITH shaped AS (
  SELECT country, player_id, session_id, {_ms("ts")} AS ts FROM {{source}}
  WHERE event = 'end' AND ts IS NOT NULL AND player_id IS NOT NULL),
incoming AS (
  SELECT country, player_id, session_id, ts, CAST(timezone('UTC', ts) AS DATE) AS event_date,
         {{audit}} AS cs_insert_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id, ts
                                     ORDER BY session_id DESC NULLS LAST, country DESC NULLS LAST) AS n
        FROM shaped) WHERE n = 1),
upserted AS (
  SELECT * FROM {{target}} s
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.player_id = s.player_id AND i.ts = s.ts)
  UNION ALL SELECT * FROM incoming)
"""

_NO_SERVING_ROWS = "(SELECT * FROM started_sessions WHERE false)"


def _upsert(template: str, source: str, target: str) -> str:
    return template.replace("{source}", source).replace("{target}", target)


_STARTED_UPSERT = _upsert(_STARTED_UPSERT_TEMPLATE, "session_events", "started_sessions")
_COMPLETED_UPSERT = _upsert(_COMPLETED_UPSERT_TEMPLATE, "session_events", "completed_sessions")

UPSERTED_STARTED_SQL = _STARTED_UPSERT + "SELECT * FROM upserted"
UPSERTED_COMPLETED_SQL = _COMPLETED_UPSERT + "SELECT * FROM upserted"


def _last_completed(source: str) -> str:
    return f"""
SELECT c.player_id, c.session_id, c.country, c.ts FROM {source} c
WHERE c.player_id = (SELECT player_id FROM {source} WHERE player_id IS NOT NULL
                     GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1)
ORDER BY c.ts DESC LIMIT 20
"""


COMPLETED_LOOKUP_SQL = _last_completed("completed_sessions")

COMPLETED_LOOKUP_AFTER_LANDING_SQL = (_COMPLETED_UPSERT + _last_completed("upserted")).replace(
    "{audit}", "CAST(NULL AS TIMESTAMPTZ)"
)

STARTED_LOOKUP_SQL = """
SELECT player_id, session_id, country, ts FROM started_sessions
WHERE country = 'IT' AND ts >= TIMESTAMPTZ '2016-09-29 00:00:00+00'
"""

STARTED_LOOKUP_AFTER_LANDING_SQL = (
    _STARTED_UPSERT
    + """
SELECT player_id, session_id, country, ts FROM upserted
WHERE country = 'IT' AND ts >= TIMESTAMPTZ '2016-11-06 00:00:00+00'
"""
).replace("{audit}", "CAST(NULL AS TIMESTAMPTZ)")

LAST_COMPLETED_PER_PLAYER_SQL = """
SELECT player_id, CAST(rank AS INTEGER) AS rank, session_id, country, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ts DESC) AS rank FROM completed_sessions)
WHERE rank <= 20
"""

_ANSWERS = """
WITH accepted AS (
  SELECT *, (route = 'completed-sessions' AND player_id IS NOT NULL)
            OR (route = 'started_sessions' AND country IS NOT NULL AND hours IS NOT NULL
                AND requested_at IS NOT NULL AND hours <= 24) AS ok
  FROM lookup_requests),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ts DESC) AS rk FROM completed_sessions),
by_player AS (
  SELECT r.request_id,
         list({'player_id': c.player_id, 'session_id': c.session_id, 'country': c.country, 'ts': c.ts}
              ORDER BY c.rk) AS items
  FROM accepted r JOIN ranked c ON c.player_id = r.player_id AND c.rk <= 20
  WHERE r.ok AND r.route = 'completed-sessions' GROUP BY r.request_id),
by_country AS (
  SELECT r.request_id,
         list({'player_id': s.player_id, 'session_id': s.session_id, 'country': s.country, 'ts': s.ts}
              ORDER BY s.player_id ASC NULLS FIRST, s.session_id ASC NULLS FIRST, s.ts) AS items
  FROM accepted r JOIN started_sessions s
    ON s.country = r.country AND s.ts >= r.requested_at - to_hours(r.hours)
  WHERE r.ok AND r.route = 'started_sessions' GROUP BY r.request_id),
answers AS (
  SELECT r.request_id, r.route, r.ok,
         coalesce(p.items, c.items,
                  CAST([] AS STRUCT(player_id VARCHAR, session_id VARCHAR, country VARCHAR, ts TIMESTAMPTZ)[]))
           AS items
  FROM accepted r LEFT JOIN by_player p USING (request_id) LEFT JOIN by_country c USING (request_id))
"""

LOOKUP_ENVELOPES_SQL = (
    _ANSWERS
    + """
SELECT request_id, route, CASE WHEN ok THEN items END AS items,
       CASE WHEN ok THEN CAST(len(items) AS BIGINT) END AS count
FROM answers
"""
)

LOOKUP_JSON_DOCUMENTS_SQL = (
    _ANSWERS
    + """
SELECT request_id,
       '{"items":[' || coalesce(list_aggr(list_transform(items, lambda x:
          '{"player_id":' || coalesce(to_json(x.player_id), 'null')
          || ',"session_id":' || coalesce(to_json(x.session_id), 'null')
          || ',"country":' || coalesce(to_json(x.country), 'null')
          || ',"ts":' || coalesce('"' || strftime(timezone('UTC', x.ts), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"', 'null')
          || '}'), 'string_agg', ','), '')
       || '],"count":' || CAST(len(items) AS VARCHAR) || '}' AS body
FROM answers WHERE ok
"""
)

STREAMED_STARTED_SQL = (
    _upsert(_STARTED_UPSERT_TEMPLATE, "raw_session_events", _NO_SERVING_ROWS) + "SELECT * FROM upserted"
)
STREAMED_COMPLETED_SQL = (
    _upsert(_COMPLETED_UPSERT_TEMPLATE, "raw_session_events", _NO_SERVING_ROWS) + "SELECT * FROM upserted"
)

STREAMED_RAW_SQL = "SELECT * FROM raw_session_events"

# Reset, load from an empty raw table, fold what was loaded.
END_TO_END_SESSIONS_SQL = (
    "WITH "
    + _ENRICHED
    + """,
candidates AS (SELECT * FROM enriched WHERE EVENT_DATE IS NOT NULL),
firsts AS (SELECT UNIQUE_ID_ROW, min(EVENT_DATE) AS first_date FROM candidates GROUP BY UNIQUE_ID_ROW),
loaded AS (
  SELECT c.* FROM candidates c JOIN firsts f
  ON c.UNIQUE_ID_ROW = f.UNIQUE_ID_ROW AND c.EVENT_DATE = f.first_date)
SELECT max(country) AS country, player_id, session_id,
       min(CASE WHEN event = 'start' THEN ts END) AS start_ts,
       max(CASE WHEN event = 'end' THEN ts END) AS end_ts,
       CAST(max(CASE WHEN event = 'start' THEN 0 ELSE 1 END) AS INTEGER) AS session_status,
       {audit} AS DL_INSERT_TS, {audit} AS DL_UPDATE_TS, max(EVENT_DATE) AS EVENT_DATE
FROM loaded GROUP BY player_id, session_id
"""
)

LANDING_LAG_SQL = """
SELECT landing_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(ts IS NULL) AS BIGINT) AS null_ts,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM session_events GROUP BY landing_file
"""

DAILY_ACTIVE_PLAYERS_SQL = """
SELECT EVENT_DATE, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT player_id) AS BIGINT) AS players,
       CAST(count(DISTINCT CASE WHEN event = 'end' THEN player_id END) AS BIGINT) AS completing_players
FROM raw_session_events WHERE EVENT_DATE IS NOT NULL GROUP BY EVENT_DATE
"""

# Counts and means only: the job's quantiles are approximate.
SESSION_LENGTH_COUNTS_SQL = """
SELECT country,
       CAST(count_if(end_ts >= start_ts) AS BIGINT) AS sessions,
       CAST(count_if(end_ts < start_ts) AS BIGINT) AS skewed,
       avg(CASE WHEN end_ts >= start_ts THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END) AS mean_seconds
FROM player_sessions
WHERE session_status = 1 AND start_ts IS NOT NULL AND end_ts IS NOT NULL
GROUP BY country
"""

# Landing lines parsed as above, then loaded with the first-date rule.
LOADED_LINES_RAW_SQL = (
    "WITH parsed AS ("
    + PARSED_LANDING_LINES_SQL
    + """),
enriched AS (
  SELECT country, event, player_id, session_id, ts, {audit} AS DL_INSERT_TS, {audit} AS DL_UPDATE_TS,
         CAST(timezone('UTC', ts) AS DATE) AS EVENT_DATE, concat_ws('-', event, session_id) AS UNIQUE_ID_ROW
  FROM parsed),
candidates AS (SELECT * FROM enriched WHERE EVENT_DATE IS NOT NULL),
firsts AS (
  SELECT UNIQUE_ID_ROW, min(EVENT_DATE) AS first_date FROM candidates GROUP BY UNIQUE_ID_ROW
  HAVING UNIQUE_ID_ROW NOT IN (SELECT UNIQUE_ID_ROW FROM raw_session_events))
SELECT * FROM raw_session_events
UNION ALL
SELECT c.* FROM candidates c JOIN firsts f ON c.UNIQUE_ID_ROW = f.UNIQUE_ID_ROW AND c.EVENT_DATE = f.first_date
"""
)

STALE_OPEN_SESSIONS_SQL = """
WITH newest AS (SELECT max(greatest(start_ts, end_ts)) AS t FROM player_sessions)
SELECT country, CAST(count(*) AS BIGINT) AS open_sessions,
       CAST(count(*) FILTER (WHERE start_ts < (SELECT t FROM newest) - INTERVAL 1 DAY) AS BIGINT) AS stale_sessions
FROM player_sessions WHERE session_status = 0 GROUP BY country
"""

# What stream_landing_to_raw returns: for each row key absent from the raw
# table, the dated rows of the first landing file (in landing order) that
# carries the key, repeats included.  ``{audit}`` is the audit time.
STREAMED_LANDING_SQL = """
WITH files AS (
  SELECT landing_file, row_number() OVER (ORDER BY min(landed_at), landing_file) AS seq
  FROM session_events GROUP BY landing_file),
enriched AS (
  SELECT e.country, e.event, e.player_id, e.session_id, e.ts, {audit} AS DL_INSERT_TS,
         {audit} AS DL_UPDATE_TS, CAST(timezone('UTC', e.ts) AS DATE) AS EVENT_DATE,
         concat_ws('-', e.event, e.session_id) AS UNIQUE_ID_ROW, f.seq
  FROM session_events e JOIN files f USING (landing_file) WHERE e.ts IS NOT NULL),
firsts AS (
  SELECT UNIQUE_ID_ROW, min(seq) AS seq FROM enriched GROUP BY UNIQUE_ID_ROW
  HAVING UNIQUE_ID_ROW NOT IN (SELECT UNIQUE_ID_ROW FROM raw_session_events))
SELECT * FROM raw_session_events
UNION ALL
SELECT country, event, player_id, session_id, ts, DL_INSERT_TS, DL_UPDATE_TS, EVENT_DATE, UNIQUE_ID_ROW
FROM enriched e JOIN firsts f USING (UNIQUE_ID_ROW, seq)
"""

#: New raw rows of a load, folded with the sessions rows of the same player and session.
REFRESHED_SESSIONS_SQL = (
    _load()
    + """,
fresh AS (SELECT DISTINCT player_id, session_id FROM inserted),
parts AS (
  SELECT country, player_id, session_id, start_ts, end_ts, session_status, DL_INSERT_TS, EVENT_DATE
  FROM player_sessions
  UNION ALL
  SELECT country, player_id, session_id, CASE WHEN event = 'start' THEN ts END, CASE WHEN event = 'end' THEN ts END,
         CASE WHEN event = 'start' THEN 0 ELSE 1 END, NULL, EVENT_DATE
  FROM inserted)
SELECT max(p.country) AS country, p.player_id, p.session_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       CAST(max(session_status) AS INTEGER) AS session_status, coalesce(min(DL_INSERT_TS), {audit}) AS DL_INSERT_TS,
       {audit} AS DL_UPDATE_TS, max(EVENT_DATE) AS EVENT_DATE
FROM parts p JOIN fresh f
ON p.player_id IS NOT DISTINCT FROM f.player_id AND p.session_id IS NOT DISTINCT FROM f.session_id
GROUP BY p.player_id, p.session_id
UNION ALL
SELECT * FROM player_sessions p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE p.player_id IS NOT DISTINCT FROM f.player_id
                  AND p.session_id IS NOT DISTINCT FROM f.session_id)
"""
)

INSERT_ONLY_MERGE_COUNTS_SQL = """
WITH known AS (SELECT DISTINCT UNIQUE_ID_ROW FROM raw_session_events),
incoming AS (SELECT concat_ws('-', event, session_id) IN (SELECT UNIQUE_ID_ROW FROM known) AS matched FROM session_events),
counts AS (SELECT count(*) AS rows, count_if(matched) AS matched FROM incoming),
target AS (SELECT count(*) AS rows FROM raw_session_events)
SELECT CAST(t.rows AS BIGINT) AS target_rows, CAST(c.rows AS BIGINT) AS incoming_rows,
       CAST(c.matched AS BIGINT) AS rows_matched, CAST(c.rows - c.matched AS BIGINT) AS rows_inserted,
       CAST(t.rows + c.rows - c.matched AS BIGINT) AS rows_after
FROM counts c, target t
"""

#: Sessions in progress counted at every instant at which one starts, and at midnight.
PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT country, timezone('UTC', start_ts) AS a, timezone('UTC', end_ts) AS z FROM player_sessions
           WHERE end_ts > start_ts),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a), z - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
         FROM s),
instants AS (SELECT DISTINCT country, CAST(midnight AS DATE) AS day, greatest(a, midnight) AS moment FROM days),
levels AS (SELECT i.country, i.day, i.moment, count(*) AS n FROM instants i
           JOIN s ON s.country IS NOT DISTINCT FROM i.country AND s.a <= i.moment AND i.moment < s.z
           GROUP BY i.country, i.day, i.moment)
SELECT country, day, CAST(n AS BIGINT) AS peak_sessions, timezone('UTC', moment) AS peak_at FROM levels
QUALIFY row_number() OVER (PARTITION BY country, day ORDER BY n DESC, moment) = 1
"""

STARTED_PAGE_INDEX_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY ts DESC, session_id) - 1 AS place
                  FROM started_sessions)
SELECT country, CAST(place // 100 + 1 AS BIGINT) AS page, CAST(count(*) AS BIGINT) AS row_count,
       arg_min(ts, place) AS first_ts, arg_min(session_id, place) AS first_session_id,
       arg_max(ts, place) AS last_ts, arg_max(session_id, place) AS last_session_id
FROM numbered GROUP BY country, place // 100
"""

WEEKLY_PLAYER_RETENTION_SQL = """
WITH starts AS (
  SELECT player_id, start_ts AS ts FROM player_sessions
  UNION ALL SELECT player_id, ts FROM session_events WHERE event = 'start'),
weeks AS (SELECT DISTINCT player_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM starts
          WHERE player_id IS NOT NULL AND ts IS NOT NULL),
cohorts AS (SELECT player_id, min(week) AS cohort_week FROM weeks GROUP BY player_id),
sizes AS (SELECT cohort_week, count(*) AS players FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS weeks_later,
       CAST(count(*) AS BIGINT) AS players, CAST(any_value(s.players) AS BIGINT) AS cohort_players
FROM weeks w JOIN cohorts c ON w.player_id = c.player_id JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, w.week
"""

SESSION_ISSUES_SQL = (
    "WITH "
    + _RAW_SESSIONS.replace("{audit}", "NULL")
    + """,
held AS (SELECT player_id, session_id, count(*) AS n, count(start_ts) AS starts, max(session_status) AS status
         FROM player_sessions GROUP BY player_id, session_id),
both_sides AS (
  SELECT coalesce(r.player_id, t.player_id) AS player_id, coalesce(r.session_id, t.session_id) AS session_id,
         coalesce(t.n, 0) AS n, t.starts, t.status, r.start_ts, r.end_ts
  FROM raw_sessions r FULL JOIN held t
  ON r.player_id IS NOT DISTINCT FROM t.player_id AND r.session_id IS NOT DISTINCT FROM t.session_id),
issues AS (
  SELECT *, 'missing' AS issue FROM both_sides WHERE n = 0
  UNION ALL SELECT *, 'repeated' FROM both_sides WHERE n > 1
  UNION ALL SELECT *, 'lost_start' FROM both_sides WHERE n > 0 AND start_ts IS NOT NULL AND starts = 0
  UNION ALL SELECT *, 'still_open' FROM both_sides WHERE n > 0 AND end_ts IS NOT NULL AND status = 0)
SELECT player_id, session_id, issue, CAST(n AS BIGINT) AS table_rows, start_ts AS raw_start_ts, end_ts AS raw_end_ts
FROM issues
"""
)

STARTS_PER_HOUR_SQL = """
WITH keys AS (SELECT DISTINCT session_id, country, date_trunc('millisecond', timezone('UTC', ts)) AS ts FROM session_events
              WHERE event = 'start' AND session_id IS NOT NULL AND country IS NOT NULL AND ts IS NOT NULL)
SELECT country, timezone('UTC', date_trunc('hour', ts)) AS hour, CAST(count(*) AS BIGINT) AS starts
FROM keys GROUP BY ALL
"""


def _erased(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(l.player_id) AS BIGINT) AS rows_erased, CAST(count(DISTINCT l.player_id) AS BIGINT) AS players_erased,
       CAST(count(*) - count(l.player_id) AS BIGINT) AS rows_after
FROM {table} t LEFT JOIN (SELECT DISTINCT player_id FROM lookup_requests) l ON t.player_id = l.player_id
"""


ERASED_PLAYERS_SQL = "UNION ALL".join(
    map(_erased, ["raw_session_events", "player_sessions", "started_sessions", "completed_sessions"])
)

PLAYER_PROFILES_SQL = """
WITH s AS (
  SELECT player_id, min(start_ts) AS a, max(end_ts) AS z, max(session_status) AS status, max(country) AS country
  FROM player_sessions WHERE player_id IS NOT NULL GROUP BY player_id, session_id),
days AS (SELECT DISTINCT player_id, CAST(timezone('UTC', a) AS DATE) AS day FROM s WHERE a IS NOT NULL),
runs AS (SELECT d.player_id, d.day, (SELECT count(*) FROM days e WHERE e.player_id = d.player_id AND e.day <= d.day) AS place
         FROM days d),
lengths AS (SELECT player_id, count(*) AS n FROM runs GROUP BY player_id, day - CAST(place AS INTEGER)),
homes AS (SELECT player_id, country FROM s WHERE country IS NOT NULL GROUP BY player_id, country
          QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, country) = 1)
SELECT s.player_id, CAST(count(*) AS BIGINT) AS sessions, CAST(count_if(status = 1) AS BIGINT) AS completed,
       min(least(a, z)) AS first_seen, max(greatest(a, z)) AS last_seen,
       CAST(coalesce(sum(CASE WHEN z > a THEN epoch_us(z) - epoch_us(a) END), 0) AS DOUBLE) / 1000000 AS play_seconds,
       CAST(coalesce((SELECT sum(n) FROM lengths l WHERE l.player_id = s.player_id), 0) AS BIGINT) AS active_days,
       CAST(coalesce((SELECT max(n) FROM lengths l WHERE l.player_id = s.player_id), 0) AS BIGINT) AS longest_streak,
       any_value(h.country) AS home_country
FROM s LEFT JOIN homes h ON h.player_id = s.player_id GROUP BY s.player_id
"""

FILLED_COUNTRIES_SQL = """
SELECT coalesce(c.country, (SELECT s.country FROM started_sessions s
                            WHERE s.player_id = c.player_id AND s.session_id = c.session_id
                            ORDER BY s.ts DESC, s.country DESC LIMIT 1)) AS country,
       player_id, session_id, ts, event_date, cs_insert_ts
FROM completed_sessions c
"""

SHARED_ACCOUNTS_SQL = """
WITH cleaned AS (
  SELECT DISTINCT player_id, session_id, start_ts, end_ts,
         translate(replace(replace(country, ' ', ''), chr(8203), ''),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
  FROM player_sessions WHERE player_id IS NOT NULL AND end_ts > start_ts),
s AS (SELECT * FROM cleaned WHERE country <> '')
SELECT a.player_id, a.session_id, a.country, a.start_ts, CAST(count(DISTINCT b.country) AS BIGINT) AS other_countries
FROM s a JOIN s b ON a.player_id = b.player_id AND a.country <> b.country
                 AND b.start_ts <= a.start_ts AND a.start_ts < b.end_ts
GROUP BY ALL
"""


def _rule(table: str, rule: str, holds: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE ({holds}) IS NOT TRUE) AS BIGINT) AS rows_failed
FROM {table} t
"""


_DATE_RULE = "event_date IS NOT DISTINCT FROM CAST(timezone('UTC', ts) AS DATE)"
_COUNTRY_RULE = "country IS NULL OR regexp_full_match(country, '[A-Z][A-Z]')"
_KNOWN_RULE = "session_id IN (SELECT session_id FROM player_sessions WHERE session_id IS NOT NULL)"
LAKE_QUALITY_SQL = "UNION ALL".join(
    _rule(*rule)
    for rule in [
        ("raw_session_events", "known_event", "event IN ('start', 'end')"),
        ("raw_session_events", "row_key", "UNIQUE_ID_ROW = concat_ws('-', event, session_id)"),
        ("raw_session_events", "event_date", _DATE_RULE),
        ("raw_session_events", "country_code", _COUNTRY_RULE),
        ("player_sessions", "unique_session",
         "session_id IN (SELECT session_id FROM player_sessions GROUP BY session_id HAVING count(*) = 1)"),
        ("player_sessions", "time_order", "end_ts IS NULL OR start_ts IS NULL OR end_ts >= start_ts"),
        ("player_sessions", "status", "session_status = CASE WHEN end_ts IS NULL THEN 0 ELSE 1 END"),
        ("player_sessions", "country_code", _COUNTRY_RULE),
        ("started_sessions", "known_session", _KNOWN_RULE),
        ("started_sessions", "event_date", _DATE_RULE),
        ("started_sessions", "country_code", _COUNTRY_RULE),
        ("completed_sessions", "known_session", _KNOWN_RULE),
        ("completed_sessions", "event_date", _DATE_RULE),
        ("completed_sessions", "country_code", _COUNTRY_RULE),
    ]
)
