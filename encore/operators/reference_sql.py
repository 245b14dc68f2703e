"""Reference SQL for the queries whose result can be stated exactly in SQL.

Each constant is a DuckDB query over the tables registered as views under
their own names (songs, users, streams, landing_files, payloads). Tests run
it beside the Spark job and compare the two results. The SQL is written for
clarity, not speed: it states what a job must return, not how it runs.
"""

from __future__ import annotations

# Play time text parsed as the jobs do: trimmed, `YYYY-MM-DD HH:MM:SS` or with
# `T`, optional 1-6 digit fraction, optional `Z` or +HH:MM/-HH:MM offset,
# shifted to UTC. Produces the columns of streams plus listen_ts.
PLAYS_WITH_TS = r"""
plays_t AS (
  SELECT *, regexp_replace(listen_time, '^\s+|\s+$', '', 'g') AS lt_text FROM streams
),
plays_ts AS (
  SELECT user_id, track_id, listen_time, source_file,
    CASE WHEN regexp_full_match(lt_text,
           '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN CAST(try_strptime(substr(lt_text, 1, 10) || ' ' || substr(lt_text, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(round(COALESCE(TRY_CAST('0' || regexp_extract(lt_text, '\.\d{1,6}') AS DOUBLE), 0) * 1000000) AS BIGINT))
              - to_minutes(CASE WHEN regexp_matches(lt_text, '[+-]\d{2}:\d{2}$')
                     THEN (CASE WHEN substr(lt_text, length(lt_text) - 5, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(lt_text, length(lt_text) - 4, 2) AS BIGINT) * 60
                             + CAST(substr(lt_text, length(lt_text) - 1, 2) AS BIGINT))
                     ELSE 0 END) AS TIMESTAMP)
    END AS listen_ts
  FROM plays_t
)"""

ENRICHED = """
enriched AS (
  SELECT s.user_id, s.track_id, s.listen_time, s.source_file, g.id, g.artists, g.album_name,
         g.track_name, g.popularity, g.duration_ms, g.track_genre, u.user_name, u.user_age,
         u.user_country, u.created_at
  FROM streams s
  JOIN songs g ON s.track_id = g.track_id
  JOIN users u ON s.user_id = u.user_id
)"""

# Enriched plays with parsed time, hour of day and date.
ENRICHED_TS = (
    PLAYS_WITH_TS
    + """,
enriched_ts AS (
  SELECT s.user_id, s.track_id, s.listen_time, s.source_file, s.listen_ts,
         CAST(hour(s.listen_ts) AS INTEGER) AS hour, CAST(s.listen_ts AS DATE) AS listen_date,
         g.id, g.artists, g.album_name, g.track_name, g.popularity, g.duration_ms, g.track_genre,
         u.user_name, u.user_age, u.user_country, u.created_at
  FROM plays_ts s
  JOIN songs g ON s.track_id = g.track_id
  JOIN users u ON s.user_id = u.user_id
)"""
)

NULL_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)


def _genre_kpis_over(source: str, keys: str) -> str:
    """Genre KPIs grouped by ``keys`` over CTE ``source`` (rows with a genre)."""
    return f"""
counts AS (
  SELECT {keys}, track_id, count(*) AS n FROM {source} WHERE track_genre IS NOT NULL
  GROUP BY {keys}, track_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, track_id) AS rn FROM counts
),
sums AS (
  SELECT {keys}, count(id) AS listen_count, avg(duration_ms) AS average_track_duration,
         CAST(COALESCE(sum(popularity), 0) AS BIGINT) AS popularity_index
  FROM {source} WHERE track_genre IS NOT NULL GROUP BY {keys}
)
SELECT {', '.join('s.' + k.strip() for k in keys.split(','))}, s.listen_count, s.average_track_duration,
       s.popularity_index, r.track_id AS most_popular_track
FROM sums s JOIN ranked r ON {' AND '.join(f's.{k.strip()} = r.{k.strip()}' for k in keys.split(','))} AND r.rn = 1
ORDER BY {keys}"""


GENRE_KPIS = "WITH " + ENRICHED + "," + _genre_kpis_over("enriched", "track_genre")

LISTEN_COUNT = (
    "WITH " + ENRICHED + """
SELECT track_genre, count(id) AS listen_count FROM enriched
WHERE track_genre IS NOT NULL GROUP BY track_genre ORDER BY track_genre"""
)

AVERAGE_TRACK_DURATION = (
    "WITH " + ENRICHED + """
SELECT track_genre, avg(duration_ms) AS average_track_duration FROM enriched
WHERE track_genre IS NOT NULL GROUP BY track_genre ORDER BY track_genre"""
)

POPULARITY_INDEX = (
    "WITH " + ENRICHED + """
SELECT track_genre, CAST(COALESCE(sum(popularity), 0) AS BIGINT) AS popularity_index FROM enriched
WHERE track_genre IS NOT NULL GROUP BY track_genre ORDER BY track_genre"""
)

MOST_POPULAR_TRACK = (
    "WITH " + ENRICHED + """,
counts AS (
  SELECT track_genre, track_id, count(*) AS n FROM enriched WHERE track_genre IS NOT NULL
  GROUP BY track_genre, track_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY track_genre ORDER BY n DESC, track_id) AS rn FROM counts)
SELECT track_genre, track_id AS most_popular_track, n AS play_count FROM ranked WHERE rn = 1
ORDER BY track_genre"""
)


def _hourly_over(keys: str) -> str:
    key_list = [k.strip() for k in keys.split(",")]
    join = " AND ".join(f"b.{k} = a.{k}" for k in key_list)
    sel = ", ".join(f"b.{k}" for k in key_list)
    return f""",
rows_h AS (SELECT * FROM enriched_ts WHERE hour IS NOT NULL),
base AS (
  SELECT {keys}, count(DISTINCT user_id) AS unique_listeners,
         CAST(count(DISTINCT track_id) AS DOUBLE) / count(track_id) AS track_diversity_index
  FROM rows_h GROUP BY {keys}
),
artist_counts AS (
  SELECT {keys}, artists, count(*) AS n FROM rows_h WHERE artists IS NOT NULL GROUP BY {keys}, artists
),
artist_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, artists) AS rn FROM artist_counts
)
SELECT {sel}, b.unique_listeners, a.artists AS top_artists, b.track_diversity_index
FROM base b LEFT JOIN artist_ranked a ON {join} AND a.rn = 1
ORDER BY {sel}"""


HOURLY_KPIS = "WITH " + ENRICHED_TS + _hourly_over("hour")

DAILY_HOURLY_KPIS = "WITH " + ENRICHED_TS + _hourly_over("listen_date, hour")

UNIQUE_LISTENERS = (
    "WITH " + ENRICHED_TS + """
SELECT hour, count(DISTINCT user_id) AS unique_listeners FROM enriched_ts
WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour"""
)

TOP_ARTISTS = (
    "WITH " + ENRICHED_TS + """,
rows_h AS (SELECT * FROM enriched_ts WHERE hour IS NOT NULL),
hours AS (SELECT DISTINCT hour FROM rows_h),
artist_counts AS (
  SELECT hour, artists, count(*) AS n FROM rows_h WHERE artists IS NOT NULL GROUP BY hour, artists
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, artists) AS rn FROM artist_counts)
SELECT h.hour, r.artists AS top_artists, CAST(COALESCE(r.n, 0) AS BIGINT) AS play_count
FROM hours h LEFT JOIN ranked r ON h.hour = r.hour AND r.rn = 1 ORDER BY h.hour"""
)

TRACK_DIVERSITY_INDEX = (
    "WITH " + ENRICHED_TS + """
SELECT hour, CAST(count(DISTINCT track_id) AS DOUBLE) / count(track_id) AS track_diversity_index
FROM enriched_ts WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour"""
)

GENRE_HOUR_KPIS = (
    "WITH " + ENRICHED_TS + """,
rows_gh AS (SELECT * FROM enriched_ts WHERE hour IS NOT NULL AND track_genre IS NOT NULL),
counts AS (SELECT track_genre, hour, track_id, count(*) AS n FROM rows_gh GROUP BY track_genre, hour, track_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_genre, hour ORDER BY n DESC, track_id) AS rn FROM counts
),
sums AS (
  SELECT track_genre, hour, count(id) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
         avg(duration_ms) AS average_track_duration
  FROM rows_gh GROUP BY track_genre, hour
)
SELECT s.track_genre, s.hour, s.listen_count, s.unique_listeners, s.average_track_duration,
       r.track_id AS most_popular_track
FROM sums s JOIN ranked r ON s.track_genre = r.track_genre AND s.hour = r.hour AND r.rn = 1
ORDER BY s.track_genre, s.hour"""
)

DAILY_GENRE_KPIS = (
    "WITH "
    + ENRICHED_TS
    + ",\nrows_d AS (SELECT * FROM enriched_ts WHERE listen_date IS NOT NULL),"
    + _genre_kpis_over("rows_d", "listen_date, track_genre")
)

COUNTRY_GENRE_KPIS = (
    "WITH " + ENRICHED + """
SELECT user_country, track_genre, count(*) AS plays, count(DISTINCT user_id) AS unique_listeners
FROM enriched WHERE user_country IS NOT NULL AND track_genre IS NOT NULL
GROUP BY user_country, track_genre ORDER BY user_country, track_genre"""
)

ARTIST_PLAY_COUNTS = (
    "WITH " + ENRICHED + """
SELECT artists, count(*) AS plays, count(DISTINCT user_id) AS unique_listeners,
       count(DISTINCT track_id) AS distinct_tracks
FROM enriched WHERE artists IS NOT NULL GROUP BY artists ORDER BY artists"""
)

TRACK_PLAY_COUNTS = (
    "WITH " + PLAYS_WITH_TS + """
SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS unique_listeners,
       min(listen_ts) AS first_play, max(listen_ts) AS last_play
FROM plays_ts WHERE track_id IS NOT NULL GROUP BY track_id ORDER BY track_id"""
)

TOP_TRACKS_PER_GENRE = (
    "WITH " + ENRICHED + """,
counts AS (
  SELECT track_genre, track_id, count(*) AS play_count FROM enriched WHERE track_genre IS NOT NULL
  GROUP BY track_genre, track_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY track_genre ORDER BY play_count DESC, track_id) AS INTEGER) AS rank
  FROM counts
)
SELECT track_genre, rank, track_id, play_count FROM ranked WHERE rank <= 10 ORDER BY track_genre, rank"""
)

TOP_ARTISTS_PER_HOUR = (
    "WITH " + ENRICHED_TS + """,
counts AS (
  SELECT hour, artists, count(*) AS play_count FROM enriched_ts
  WHERE hour IS NOT NULL AND artists IS NOT NULL GROUP BY hour, artists
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY play_count DESC, artists) AS INTEGER) AS rank
  FROM counts
)
SELECT hour, rank, artists, play_count FROM ranked WHERE rank <= 3 ORDER BY hour, rank"""
)

USER_LISTENING_SUMMARY = (
    "WITH " + ENRICHED_TS + """
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       CAST(COALESCE(sum(duration_ms), 0) AS BIGINT) AS listened_ms,
       min(listen_ts) AS first_listen, max(listen_ts) AS last_listen
FROM enriched_ts GROUP BY user_id ORDER BY user_id"""
)

PLAYS_WITH_SONGS = """
SELECT s.user_id, s.track_id, s.listen_time, s.source_file, g.id, g.artists, g.album_name,
       g.track_name, g.popularity, g.duration_ms, g.track_genre
FROM streams s JOIN songs g ON s.track_id = g.track_id"""

ENRICHED_PLAYS = "WITH " + ENRICHED + "\nSELECT * FROM enriched"

FILL_MISSING = """
SELECT id, track_id, COALESCE(artists, 'Unknown Artist') AS artists,
       COALESCE(album_name, 'Unknown Album') AS album_name,
       COALESCE(track_name, 'Unknown Track') AS track_name, popularity, duration_ms, track_genre
FROM songs ORDER BY id"""

DROP_NULL_KEYS = "SELECT * FROM songs WHERE track_genre IS NOT NULL ORDER BY id"

PARSE_LISTEN_TIME = "WITH " + PLAYS_WITH_TS + "\nSELECT user_id, track_id, listen_time, listen_ts FROM plays_ts"

LISTEN_HOUR = (
    "WITH " + PLAYS_WITH_TS + """
SELECT user_id, track_id, listen_time, CAST(hour(listen_ts) AS INTEGER) AS hour FROM plays_ts"""
)

_GENRE_ROWS = """
SELECT track_genre, CAST(listen_count AS INTEGER) AS listen_count,
       CAST(average_track_duration AS DOUBLE) AS avg_track_duration_sec,
       CAST(popularity_index AS DOUBLE) AS popularity_index, most_popular_track,
       CAST(NULL AS INTEGER) AS stream_hour, CAST(NULL AS INTEGER) AS unique_listeners,
       CAST(NULL AS VARCHAR) AS top_artists, CAST(NULL AS DOUBLE) AS track_diversity_index,
       'genre' AS kpi_type
FROM genre_kpis"""

_HOURLY_ROWS = """
SELECT CAST(NULL AS VARCHAR) AS track_genre, CAST(NULL AS INTEGER) AS listen_count,
       CAST(NULL AS DOUBLE) AS avg_track_duration_sec, CAST(NULL AS DOUBLE) AS popularity_index,
       CAST(NULL AS VARCHAR) AS most_popular_track, CAST(hour AS INTEGER) AS stream_hour,
       CAST(unique_listeners AS INTEGER) AS unique_listeners, top_artists,
       track_diversity_index, 'hourly' AS kpi_type
FROM hourly_kpis"""


def _nested(name: str, sql: str) -> str:
    """``sql`` (which may start with WITH) as a named subquery CTE."""
    return f"{name} AS ({sql})"


GENRE_KPI_ROWS = "WITH " + _nested("genre_kpis", GENRE_KPIS) + _GENRE_ROWS
HOURLY_KPI_ROWS = "WITH " + _nested("hourly_kpis", HOURLY_KPIS) + _HOURLY_ROWS
KPI_METRICS = (
    "WITH " + _nested("genre_kpis", GENRE_KPIS) + ", " + _nested("hourly_kpis", HOURLY_KPIS)
    + _GENRE_ROWS + "\nUNION ALL" + _HOURLY_ROWS
)

ROW_COUNTS = """
SELECT 'songs' AS table_name, count(*) AS row_count FROM songs
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'streams', count(*) FROM streams
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
UNION ALL SELECT 'payloads', count(*) FROM payloads"""

_COLUMNS = {
    "songs": ["id", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms", "track_genre"],
    "users": ["user_id", "user_name", "user_age", "user_country", "created_at"],
    "streams": ["user_id", "track_id", "listen_time", "source_file"],
}
_TYPES = {
    "songs": ["BIGINT", "STRING", "STRING", "STRING", "STRING", "BIGINT", "BIGINT", "STRING"],
    "users": ["BIGINT", "STRING", "BIGINT", "STRING", "STRING"],
    "streams": ["BIGINT", "STRING", "STRING", "STRING"],
}

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {t}"
    for t, cols in _COLUMNS.items()
    for c in cols
)

DISTINCT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM songs"
    for c in ("artists", "album_name", "track_name")
)

DUPLICATE_COUNT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_count"
    for t in _COLUMNS
)

TABLE_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{_TYPES[t][i]}' AS data_type, "
    f"count({c}) AS non_null_count, count(*) AS row_count FROM {t}"
    for t, cols in _COLUMNS.items()
    for i, c in enumerate(cols)
)

NULL_TOKEN_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IN {NULL_TOKENS_SQL}) AS token_count, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s|\\s$')) AS padded_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in _COLUMNS.items()
    if t in ("songs", "users")
    for c, ty in zip(cols, _TYPES[t])
    if ty == "STRING"
)

INPUT_READINESS = """
SELECT 'users' AS input, count(*) AS row_count, count(*) > 0 AS ready FROM users
UNION ALL SELECT 'songs', count(*), count(*) > 0 FROM songs
UNION ALL SELECT 'plays', count(*), count(*) > 0 FROM landing_files
  WHERE starts_with(path, 'landing/plays/') AND ends_with(path, '.csv')"""

ORDERED_PAGE = "SELECT * FROM songs ORDER BY id LIMIT 50 OFFSET 50"

PREVIEW = "SELECT * FROM songs ORDER BY id LIMIT 5"

ORPHAN_PLAYS = """
SELECT s.user_id, s.track_id, s.listen_time, s.source_file,
  CASE WHEN s.track_id IS NULL THEN 'null_track'
       WHEN NOT EXISTS (SELECT 1 FROM songs g WHERE g.track_id = s.track_id) THEN 'unknown_track'
       WHEN s.user_id IS NULL THEN 'null_user'
       WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id) THEN 'unknown_user'
  END AS reason
FROM streams s
WHERE s.track_id IS NULL OR s.user_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM songs g WHERE g.track_id = s.track_id)
   OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)"""

FILE_RECONCILIATION = """
WITH sm AS (SELECT track_id, count(*) AS k FROM songs WHERE track_id IS NOT NULL GROUP BY track_id),
um AS (SELECT user_id, count(*) AS k FROM users WHERE user_id IS NOT NULL GROUP BY user_id),
m AS (
  SELECT s.source_file, COALESCE(sm.k, 0) * COALESCE(um.k, 0) AS e
  FROM streams s LEFT JOIN sm ON s.track_id = sm.track_id LEFT JOIN um ON s.user_id = um.user_id
)
SELECT source_file, count(*) AS plays, count(*) FILTER (WHERE e > 0) AS matched_plays,
       CAST(sum(e) AS BIGINT) AS enriched_rows
FROM m GROUP BY source_file ORDER BY source_file"""

DUPLICATE_PLAYS = """
SELECT user_id, track_id, listen_time, count(*) AS copies, count(DISTINCT source_file) AS files
FROM streams GROUP BY user_id, track_id, listen_time HAVING count(*) > 1"""

LATE_PLAYS = (
    "WITH " + PLAYS_WITH_TS + r""",
dated AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)landing/plays/(\d{4}-\d{2}-\d{2})/', 2), '') AS DATE) AS file_date,
         CAST(listen_ts AS DATE) AS listen_date
  FROM plays_ts
)
SELECT user_id, track_id, listen_time, source_file, CAST(file_date - listen_date AS INTEGER) AS lag_days
FROM dated WHERE listen_date < file_date"""
)

CATALOGUE_DUPLICATES = """
SELECT track_id, count(*) AS catalogue_rows,
       list_sort(list_distinct(list(track_genre) FILTER (WHERE track_genre IS NOT NULL))) AS genres
FROM songs WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1 ORDER BY track_id"""

USER_CONFLICTS = """
WITH v AS (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS versions,
       list_sort(list_distinct(list(user_country) FILTER (WHERE user_country IS NOT NULL))) AS countries
FROM v GROUP BY user_id HAVING count(*) > 1 ORDER BY user_id"""

PLAYS_QUARANTINE = (
    "WITH " + PLAYS_WITH_TS + r"""
SELECT user_id, track_id, listen_time, source_file, listen_ts,
  CASE WHEN user_id IS NULL THEN 'null_user'
       WHEN track_id IS NULL OR regexp_full_match(track_id, '\s*') THEN 'null_track'
       WHEN listen_ts IS NULL THEN 'bad_time'
       ELSE 'ok' END AS status
FROM plays_ts"""
)

ARCHIVE_KEYS = """
WITH k AS (SELECT path, 'archive/' || regexp_extract(path, '[^/]*$') AS archive_key FROM landing_files)
SELECT path, archive_key, count(*) OVER (PARTITION BY archive_key) AS clash_count FROM k ORDER BY path"""

_PAYLOAD = """
parsed AS (
  SELECT request_id, status_code,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS parsed,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS obj
  FROM payloads
)"""

JSON_RECORDS = (
    "WITH " + _PAYLOAD + """,
people AS (
  SELECT request_id, TRY_CAST(json_extract(obj, '$.number') AS INTEGER) AS number,
         CAST(json_extract(obj, '$.people') AS JSON[]) AS arr
  FROM parsed WHERE obj IS NOT NULL AND json_type(obj, '$.people') = 'ARRAY'
)
SELECT request_id, CAST(i - 1 AS INTEGER) AS position, number,
       json_extract_string(arr[i], '$.craft') AS craft, json_extract_string(arr[i], '$.name') AS name
FROM people, range(1, len(arr) + 1) AS r(i)
ORDER BY request_id, position"""
)

FORMAT_RECORDS = (
    "WITH records AS (" + JSON_RECORDS + """)
SELECT request_id, position,
       CASE WHEN name IS NOT NULL AND craft IS NOT NULL
            THEN name || ' is currently in space flying on the ' || craft || '! Hello! :)' END AS line
FROM records"""
)

PAYLOAD_CHECKS = (
    "WITH " + _PAYLOAD + """,
fields AS (
  SELECT request_id, status_code, parsed,
         TRY_CAST(json_extract(obj, '$.number') AS INTEGER) AS declared,
         CASE WHEN json_type(obj, '$.people') = 'ARRAY' THEN CAST(json_array_length(obj, '$.people') AS INTEGER) END AS listed
  FROM parsed
)
SELECT request_id, status_code, parsed, declared, listed, COALESCE(declared = listed, false) AS consistent
FROM fields ORDER BY request_id"""
)

CSV_EXPORT = "SELECT * FROM songs"

TABLE_REPLACE = "SELECT * FROM users"


def _nullify(column: str) -> str:
    return f"CASE WHEN {column} IN {NULL_TOKENS_SQL} THEN NULL ELSE {column} END AS {column}"


DIMENSION_LOAD_SONGS = f"""
SELECT id, {_nullify('track_id')},
       COALESCE(CASE WHEN artists IN {NULL_TOKENS_SQL} THEN NULL ELSE artists END, 'Unknown Artist') AS artists,
       COALESCE(CASE WHEN album_name IN {NULL_TOKENS_SQL} THEN NULL ELSE album_name END, 'Unknown Album') AS album_name,
       COALESCE(CASE WHEN track_name IN {NULL_TOKENS_SQL} THEN NULL ELSE track_name END, 'Unknown Track') AS track_name,
       popularity, duration_ms, {_nullify('track_genre')}
FROM songs"""

DIMENSION_LOAD_USERS = f"""
SELECT user_id, {_nullify('user_name')}, user_age, {_nullify('user_country')}, {_nullify('created_at')}
FROM users"""

CSV_SCAN = f"""
SELECT id, {_nullify('track_id')}, {_nullify('artists')}, {_nullify('album_name')},
       {_nullify('track_name')}, popularity, duration_ms, {_nullify('track_genre')}
FROM songs"""

DAILY_KPI_BACKFILL = (
    r"""WITH dated AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)landing/plays/(\d{4}-\d{2}-\d{2})/', 2), '') AS DATE) AS run_date
  FROM streams
),
enriched_d AS (
  SELECT s.run_date, s.track_id, g.id, g.duration_ms, g.popularity, g.track_genre
  FROM dated s JOIN songs g ON s.track_id = g.track_id JOIN users u ON s.user_id = u.user_id
  WHERE s.run_date IS NOT NULL
),"""
    + _genre_kpis_over("enriched_d", "run_date, track_genre")
)

WINDOWED_GENRE_PLAYS = (
    "WITH " + ENRICHED_TS + """
SELECT date_trunc('hour', listen_ts) AS window_start, track_genre, count(*) AS plays,
       count(DISTINCT user_id) AS unique_listeners
FROM enriched_ts WHERE listen_ts IS NOT NULL AND track_genre IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""
)

WATERMARKED_HOURLY_PLAYS = (
    "WITH " + PLAYS_WITH_TS + """
SELECT date_trunc('hour', listen_ts) AS window_start, count(*) AS plays
FROM plays_ts WHERE listen_ts IS NOT NULL GROUP BY 1"""
)

STREAMING_DEDUP_PLAYS = """
SELECT user_id, track_id, listen_time, min(source_file) AS first_file
FROM streams GROUP BY user_id, track_id, listen_time"""

LISTENING_SESSIONS = (
    "WITH " + PLAYS_WITH_TS + """,
gaps AS (
  SELECT *, lag(listen_ts) OVER (PARTITION BY user_id ORDER BY listen_ts) AS before
  FROM plays_ts WHERE user_id IS NOT NULL AND listen_ts IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN listen_ts <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY listen_ts) AS session
  FROM gaps
)
SELECT user_id, min(listen_ts) AS session_start, max(listen_ts) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks
FROM numbered GROUP BY user_id, session"""
)

PEAK_CONCURRENT_LISTENERS = (
    "WITH " + PLAYS_WITH_TS + """,
lengths AS (
  SELECT track_id, max(duration_ms) AS ms FROM songs
  WHERE duration_ms BETWEEN 1 AND 86400000 GROUP BY track_id
),
spans AS (
  SELECT DISTINCT user_id, listen_ts AS start_ts, listen_ts + to_milliseconds(ms) AS end_ts
  FROM plays_ts JOIN lengths USING (track_id) WHERE user_id IS NOT NULL AND listen_ts IS NOT NULL
),
-- The count can only rise when a play starts, so those moments and the full hours are enough.
moments AS (
  SELECT start_ts AS moment FROM spans
  UNION
  SELECT unnest(generate_series(date_trunc('hour', start_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) FROM spans
),
counts AS (
  SELECT moment, count(DISTINCT user_id) AS listeners
  FROM moments JOIN spans ON start_ts <= moment AND moment < end_ts GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, max(listeners) AS peak_listeners,
       arg_min(moment, (-listeners, moment)) AS peak_at
FROM counts GROUP BY hour_start"""
)

LISTENING_CUBE = (
    "WITH " + ENRICHED_TS + """
SELECT listen_date, user_country, track_genre, count(*) AS plays, count(DISTINCT user_id) AS unique_listeners
FROM enriched_ts GROUP BY CUBE (listen_date, user_country, track_genre)
HAVING (GROUPING(listen_date) = 1 OR listen_date IS NOT NULL)
  AND (GROUPING(user_country) = 1 OR user_country IS NOT NULL)
  AND (GROUPING(track_genre) = 1 OR track_genre IS NOT NULL) AND count(*) > 0"""
)

GENRE_AUDIENCE_OVERLAP = (
    "WITH " + ENRICHED_TS + """,
audience AS (
  SELECT DISTINCT track_genre, user_id FROM enriched_ts
  WHERE track_genre IS NOT NULL AND listen_date BETWEEN DATE '2024-06-08' AND DATE '2024-06-21'
),
sizes AS (SELECT track_genre, count(*) AS n FROM audience GROUP BY track_genre),
shared AS (
  SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, count(*) AS n
  FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.track_genre < b.track_genre GROUP BY ALL
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.n AS listeners_a, b.n AS listeners_b,
       COALESCE(s.n, 0) AS shared_listeners
FROM sizes a JOIN sizes b ON a.track_genre < b.track_genre
LEFT JOIN shared s ON s.genre_a = a.track_genre AND s.genre_b = b.track_genre"""
)

LISTENER_RETENTION = (
    "WITH " + PLAYS_WITH_TS + """,
weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', listen_ts) AS DATE) AS week
  FROM plays_ts WHERE user_id IS NOT NULL AND listen_ts IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size"""
)

PLAY_VOLUME_ALERTS = r"""
WITH dated AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)landing/plays/(\d{4}-\d{2}-\d{2})/', 2), '') AS DATE) AS run_date
  FROM streams
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM dated
),
counts AS (
  SELECT c.run_date, count(d.run_date) AS plays FROM calendar c LEFT JOIN dated d USING (run_date) GROUP BY c.run_date
),
judged AS (
  SELECT c.run_date, c.plays, avg(b.plays) AS usual_plays
  FROM counts c JOIN counts b ON b.run_date BETWEEN c.run_date - 7 AND c.run_date - 1
  GROUP BY c.run_date, c.plays HAVING count(*) = 7
)
SELECT *, CASE WHEN plays < usual_plays / 2 THEN 'low' ELSE 'high' END AS alert
FROM judged WHERE plays < usual_plays / 2 OR plays > usual_plays * 2"""

# Query name -> reference SQL, for every query with an exact SQL statement.
QUERIES = {
    "genre_kpis": GENRE_KPIS,
    "listen_count": LISTEN_COUNT,
    "average_track_duration": AVERAGE_TRACK_DURATION,
    "popularity_index": POPULARITY_INDEX,
    "most_popular_track": MOST_POPULAR_TRACK,
    "hourly_kpis": HOURLY_KPIS,
    "unique_listeners": UNIQUE_LISTENERS,
    "top_artists": TOP_ARTISTS,
    "track_diversity_index": TRACK_DIVERSITY_INDEX,
    "genre_hour_kpis": GENRE_HOUR_KPIS,
    "daily_genre_kpis": DAILY_GENRE_KPIS,
    "daily_hourly_kpis": DAILY_HOURLY_KPIS,
    "country_genre_kpis": COUNTRY_GENRE_KPIS,
    "artist_play_counts": ARTIST_PLAY_COUNTS,
    "track_play_counts": TRACK_PLAY_COUNTS,
    "top_tracks_per_genre": TOP_TRACKS_PER_GENRE,
    "top_artists_per_hour": TOP_ARTISTS_PER_HOUR,
    "user_listening_summary": USER_LISTENING_SUMMARY,
    "plays_with_songs": PLAYS_WITH_SONGS,
    "enriched_plays": ENRICHED_PLAYS,
    "fill_missing": FILL_MISSING,
    "drop_null_keys": DROP_NULL_KEYS,
    "parse_listen_time": PARSE_LISTEN_TIME,
    "listen_hour": LISTEN_HOUR,
    "genre_kpi_rows": GENRE_KPI_ROWS,
    "hourly_kpi_rows": HOURLY_KPI_ROWS,
    "kpi_metrics": KPI_METRICS,
    "row_counts": ROW_COUNTS,
    "null_counts": NULL_COUNTS,
    "distinct_counts": DISTINCT_COUNTS,
    "duplicate_count": DUPLICATE_COUNT,
    "table_summary": TABLE_SUMMARY,
    "null_token_report": NULL_TOKEN_REPORT,
    "input_readiness": INPUT_READINESS,
    "ordered_page": ORDERED_PAGE,
    "preview": PREVIEW,
    "orphan_plays": ORPHAN_PLAYS,
    "file_reconciliation": FILE_RECONCILIATION,
    "duplicate_plays": DUPLICATE_PLAYS,
    "late_plays": LATE_PLAYS,
    "catalogue_duplicates": CATALOGUE_DUPLICATES,
    "user_conflicts": USER_CONFLICTS,
    "plays_quarantine": PLAYS_QUARANTINE,
    "archive_keys": ARCHIVE_KEYS,
    "json_records": JSON_RECORDS,
    "format_records": FORMAT_RECORDS,
    "payload_checks": PAYLOAD_CHECKS,
    "csv_export": CSV_EXPORT,
    "enriched_plays_export": ENRICHED_PLAYS,
    "table_replace": TABLE_REPLACE,
    "genre_kpi_append": GENRE_KPI_ROWS,
    "hourly_kpi_append": HOURLY_KPI_ROWS,
    "dimension_load_songs": DIMENSION_LOAD_SONGS,
    "dimension_load_users": DIMENSION_LOAD_USERS,
    "listening_sessions": LISTENING_SESSIONS,
    "listener_retention": LISTENER_RETENTION,
    "peak_concurrent_listeners": PEAK_CONCURRENT_LISTENERS,
    "listening_cube": LISTENING_CUBE,
    "genre_audience_overlap": GENRE_AUDIENCE_OVERLAP,
    "play_volume_alerts": PLAY_VOLUME_ALERTS,
    "daily_kpi_backfill": DAILY_KPI_BACKFILL,
}
