"""Independent DuckDB reference SQL defining the expected results of this package's queries."""

PLAYS = """(
    SELECT *, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time
    FROM activity_log WHERE page = 'NextSong'
)"""

DIM_SONGS = """
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM song_catalog WHERE song_id IS NOT NULL
"""

DIM_ARTISTS = """
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL
"""

DIM_USERS = f"""
    SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM {PLAYS} WHERE userid <> ''
"""

DIM_TIME = f"""
    SELECT DISTINCT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           week(start_time)::INT AS week, month(start_time)::INT AS month,
           year(start_time)::INT AS year, dayofweek(start_time)::INT + 1 AS weekday,
           dayofweek(start_time)::INT AS weekday_sun0, isodow(start_time)::INT - 1 AS weekday_mon0,
           isodow(start_time)::INT AS weekday_iso
    FROM {PLAYS}
"""

MUSIC_MATCH_AUDIT = f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS play, * FROM {PLAYS}),
    matches AS (
        SELECT count(s.title) AS title,
               count(*) FILTER (s.artist_name = p.artist) AS title_artist,
               count(*) FILTER (s.artist_name = p.artist AND s.duration = p.length)
                   AS title_artist_duration
        FROM numbered p LEFT JOIN song_catalog s ON s.title = p.song
        GROUP BY play
    )
    SELECT match_rule, count(records) AS plays, count(*) FILTER (records > 0) AS matched_plays,
           count(*) FILTER (records > 1) AS ambiguous_plays,
           coalesce(sum(records), 0)::BIGINT AS pairs
    FROM (VALUES ('title'), ('title_artist'), ('title_artist_duration')) rules(match_rule)
    LEFT JOIN (UNPIVOT matches ON COLUMNS(*) INTO NAME match_rule VALUE records) USING (match_rule)
    GROUP BY match_rule
"""

MUSIC_STAR_CHECKS = f"""
    WITH songs AS ({DIM_SONGS}), artists AS ({DIM_ARTISTS}), users AS ({DIM_USERS}),
    times AS ({DIM_TIME}),
    fact AS (
        FROM {PLAYS}
        LEFT JOIN song_catalog ON title = song AND artist_name = artist AND duration = length
    ),
    checks(check_name, checked, sound) AS (
        SELECT 'time.start_time', count(*), count(DISTINCT start_time) FROM times
        UNION ALL SELECT 'users.user_id', count(*), count(DISTINCT user_id) FROM users
        UNION ALL SELECT 'songs.song_id', count(*), count(DISTINCT song_id) FROM songs
        UNION ALL SELECT 'artists.artist_id', count(*), count(DISTINCT artist_id) FROM artists
        UNION ALL SELECT 'songplays -> time', count(start_time),
            count(*) FILTER (start_time IN (SELECT start_time FROM times)) FROM fact
        UNION ALL SELECT 'songplays -> users', count(userid),
            count(*) FILTER (userid IN (SELECT user_id FROM users)) FROM fact
        UNION ALL SELECT 'songplays -> songs', count(song_id),
            count(*) FILTER (song_id IN (SELECT song_id FROM songs)) FROM fact
        UNION ALL SELECT 'songplays -> artists', count(artist_id),
            count(*) FILTER (artist_id IN (SELECT artist_id FROM artists)) FROM fact
        UNION ALL SELECT 'songs -> artists', count(artist_id),
            count(*) FILTER (artist_id IN (SELECT artist_id FROM artists)) FROM songs
    )
    SELECT check_name, checked, checked - sound AS violations, checked = sound AS passed FROM checks
"""

EVENT_SURROGATE_KEYS = """
    SELECT *, row_number() OVER (ORDER BY ts, sessionid, iteminsession, file_date) - 1 AS event_key
    FROM (SELECT DISTINCT sessionid, iteminsession, file_date, ts FROM activity_log)
"""

USERS_UPSERT_LEVEL = f"""
    SELECT DISTINCT userid AS user_id, first_value(firstname) OVER w AS first_name,
           first_value(lastname) OVER w AS last_name, first_value(gender) OVER w AS gender,
           last_value(level) OVER w AS level
    FROM {PLAYS} WHERE userid <> ''
    WINDOW w AS (PARTITION BY userid ORDER BY ts, sessionid, iteminsession, file_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

ARTISTS_INSERT_IGNORE = """
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           CASE WHEN year > 0 THEN 1 ELSE 2 END AS load_number
    FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY load_number, song_file, line_no) = 1
"""

LIBRARY_LAST_WRITE = """
    SELECT artist_name, year, title, song_id, artist_location,
           count(*) OVER (PARTITION BY artist_name, year) AS writes
    FROM song_catalog WHERE artist_name IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY artist_name, year ORDER BY song_file DESC, line_no DESC) = 1
"""

LIBRARY_KEY_LOOKUP = """
    SELECT year, title, row_number() OVER (ORDER BY title) AS position, artist_name, artist_location
    FROM (
        SELECT * FROM song_catalog WHERE year = 1970 AND title IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY title ORDER BY song_file DESC, line_no DESC) = 1
    )
"""

LISTENERS_OF_SONG = """
    SELECT sessionid, iteminsession,
           row_number() OVER (ORDER BY sessionid, iteminsession) AS position, firstname, lastname
    FROM (
        SELECT * FROM activity_log WHERE song = 'Vorlan Skemi' AND artist <> ''
        QUALIFY row_number()
            OVER (PARTITION BY sessionid, iteminsession ORDER BY file_date DESC) = 1
    )
"""

SESSION_ITEM_LOOKUP = """
    WITH stored AS (
        SELECT sessionid, iteminsession, artist, nullif(song, '') AS song, length::FLOAT AS length
        FROM activity_log WHERE artist <> ''
        QUALIFY row_number()
            OVER (PARTITION BY sessionid, iteminsession ORDER BY file_date DESC) = 1
    )
    SELECT 'item_' || iteminsession AS lookup_name, *
    FROM stored WHERE sessionid = 388 AND iteminsession IN (1, 4)
    UNION ALL (SELECT 'hit', * FROM stored ORDER BY sessionid DESC, iteminsession DESC LIMIT 1)
"""

USER_SESSION_LOOKUP = """
    WITH stored AS (
        SELECT userid, sessionid, iteminsession,
               row_number() OVER (PARTITION BY userid, sessionid ORDER BY iteminsession)::INT
                   AS position,
               artist, nullif(song, '') AS song, nullif(firstname, '') AS firstname,
               nullif(lastname, '') AS lastname
        FROM (
            SELECT * FROM activity_log WHERE artist <> '' AND userid <> ''
            QUALIFY row_number()
                OVER (PARTITION BY userid, sessionid, iteminsession ORDER BY file_date DESC) = 1
        )
    ), longest AS (
        SELECT userid, sessionid FROM stored ORDER BY position DESC, sessionid, userid LIMIT 1
    )
    SELECT 'session_182' AS lookup_name, * FROM stored WHERE userid = '10' AND sessionid = 182
    UNION ALL SELECT 'hit', stored.* FROM stored JOIN longest USING (userid, sessionid)
"""

USER_PLAN_HISTORY = """
    SELECT userid AS user_id, (row_number() OVER in_order)::INT AS version, level, ts AS valid_from,
           lead(ts) OVER in_order AS valid_to
    FROM (
        SELECT * FROM activity_log WHERE page = 'NextSong' AND userid <> '' AND level <> ''
        QUALIFY level IS DISTINCT FROM
            lag(level) OVER (PARTITION BY userid ORDER BY ts, sessionid, iteminsession, file_date)
    )
    WINDOW in_order AS (PARTITION BY userid ORDER BY ts, sessionid, iteminsession, file_date)
"""

TITLES_USER_FUNCTION = """
    SELECT song_file, line_no, lower(title) AS title_lower,
           coalesce(len(string_split(title, ',')), 0)::INT AS pieces, title IS NOT NULL AS has_title
    FROM song_catalog
"""
