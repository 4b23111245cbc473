"""Expected results for this package's queries, implemented independently in DuckDB SQL."""

from starloom.plans.music.expected_sql import PLAYS

CLEAN_EVENTS = """
    SELECT userid, sessionid, iteminsession, ts, firstname, page, level, song
    FROM activity_log WHERE sessionid IS NOT NULL AND userid <> ''
"""

DOWNGRADE_PHASES = """
    SELECT userid, sessionid, iteminsession, ts, page, level,
           CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS downgraded,
           count(*) FILTER (page = 'Submit Downgrade')
               OVER (PARTITION BY userid ORDER BY ts DESC) AS phase
    FROM activity_log WHERE userid <> ''
"""

HOME_VISIT_PERIODS = """
    SELECT userid, sessionid, iteminsession, ts, page,
           count(*) FILTER (page = 'Home') OVER (PARTITION BY userid ORDER BY ts) AS period_by_time,
           count(*) FILTER (page = 'Home') OVER (
               PARTITION BY userid ORDER BY ts, sessionid, iteminsession, file_date
               ROWS UNBOUNDED PRECEDING
           ) AS period_by_row
    FROM activity_log WHERE page IN ('Home', 'NextSong')
"""

PLAYS_BETWEEN_HOME_VISITS = f"""
    SELECT coalesce(sum(n), 0)::BIGINT AS plays, count(*) AS periods, avg(n) AS mean_plays
    FROM (
        SELECT count(*) AS n FROM ({HOME_VISIT_PERIODS})
        WHERE page = 'NextSong' GROUP BY userid, period_by_time
    )
"""

SESSION_PLAYLISTS = """
    SELECT userid, sessionid, iteminsession,
           row_number() OVER (PARTITION BY userid, sessionid ORDER BY iteminsession)::INT
               AS position,
           artist, song, firstname, lastname
    FROM (
        SELECT * FROM activity_log WHERE artist <> '' AND userid <> ''
        QUALIFY row_number()
            OVER (PARTITION BY userid, sessionid, iteminsession ORDER BY file_date DESC) = 1
    )
"""

PLAYS_PER_HOUR = (
    f"SELECT hour(start_time)::INT AS hour, count(*) AS plays FROM {PLAYS} GROUP BY 1"
)

TOP_ARTISTS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, artist)::INT AS position, artist,
           count(*) AS plays
    FROM {PLAYS} GROUP BY artist ORDER BY 1 LIMIT 20
"""

SONG_PLAY_COUNTS = f"""
    SELECT song AS title, count(*) AS plays FROM {PLAYS} WHERE song IS NOT NULL GROUP BY song
"""

TOP_SONGS_BY_MONTH = f"""
    WITH first_songs AS (
        SELECT title, artist_name, duration, min(song_id) AS song_id
        FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL
    ), counts AS (
        SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, level, song_id,
               count(*) AS plays, count(DISTINCT nullif(userid, '')) AS listeners
        FROM {PLAYS} JOIN first_songs ON title = song AND artist_name = artist AND duration = length
        GROUP BY ALL
    )
    SELECT year, month, level,
           row_number() OVER (PARTITION BY year, month, level ORDER BY plays DESC, song_id)::INT
               AS position,
           song_id, plays, listeners
    FROM counts QUALIFY "position" <= 10
"""

USERS_BY_GENDER = (
    "SELECT gender, count(DISTINCT userid) AS users FROM activity_log GROUP BY gender"
)

PAGES_NOT_VISITED = """
    SELECT page FROM activity_log WHERE page IS NOT NULL
    EXCEPT SELECT page FROM activity_log WHERE userid = ''
"""
