"""Expected results for this package's queries, implemented independently in DuckDB SQL."""

_TABLES = """
    activity_log song_catalog title_basics title_crew name_basics title_ratings bike_trips
    bike_stations access_log product_reviews city_points forum_posts
""".split()
_NUMBER_COLUMNS = "sessionid iteminsession ts registration status length".split()
_TEXT_COLUMNS = """
    userid firstname lastname gender level location useragent auth page method artist song
""".split()


def _unique_key_check_sql(check_name: str, keys_sql: str) -> str:
    return f"""(
        WITH keys AS ({keys_sql}),
        complete AS (SELECT *, count(*) AS n FROM keys WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
        SELECT '{check_name}' AS check_name, (SELECT count(*) FROM keys) AS row_count,
               ((SELECT count(*) FROM keys) - coalesce(sum(n), 0))::BIGINT AS null_key_rows,
               count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
               count(*) = (SELECT count(*) FROM keys) AS passed
        FROM complete
    )"""


def _foreign_key_check_sql(check_name: str, child_sql: str, parent_sql: str) -> str:
    return f"""(
        SELECT '{check_name}' AS check_name, count(*) AS checked, count(*) FILTER (orphan) AS orphans,
               count(DISTINCT k) FILTER (orphan) AS orphan_keys, orphans = 0 AS passed
        FROM (
            SELECT k, NOT EXISTS (FROM ({parent_sql}) parent(k) WHERE parent.k = child.k) AS orphan
            FROM ({child_sql}) child(k) WHERE k IS NOT NULL
        )
    )"""


TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {table}"
    for table in _TABLES
)

PROFILE_NULLS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name}::VARCHAR = '') AS empty_count
    FROM activity_log
    """ for name in [*_NUMBER_COLUMNS, *_TEXT_COLUMNS, "file_date"])

DESCRIBE_COLUMNS = " UNION ALL BY NAME ".join(
    [f"""
        SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean,
               stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min_number,
               max({name})::DOUBLE AS max_number
        FROM activity_log
        """ for name in _NUMBER_COLUMNS]
    + [f"""
        SELECT '{name}' AS column_name, count({name}) AS value_count, min({name}) AS min_text,
               max({name}) AS max_text
        FROM activity_log
        """ for name in _TEXT_COLUMNS]
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    [
        _unique_key_check_sql(
            "event", "SELECT sessionid, iteminsession FROM activity_log"
        ),
        _unique_key_check_sql(
            "play_id",
            "SELECT sessionid, floor(ts / 1000) AS sec FROM activity_log WHERE page = 'NextSong'",
        ),
        _unique_key_check_sql("song", "SELECT song_id FROM song_catalog"),
        _unique_key_check_sql(
            "song_match", "SELECT title, artist_name, duration FROM song_catalog"
        ),
        _unique_key_check_sql("trip", "SELECT trip_id FROM bike_trips"),
        _unique_key_check_sql("station", "SELECT id FROM bike_stations"),
    ]
)

_STATION_IDS = "SELECT id FROM bike_stations"
_TITLE_KEYS = "SELECT tconst FROM title_basics"

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    [
        _foreign_key_check_sql(
            "song_artist",
            "SELECT artist_id FROM song_catalog",
            "SELECT artist_id FROM song_catalog WHERE artist_name IS NOT NULL",
        ),
        _foreign_key_check_sql(
            "trip_from", "SELECT from_station_id FROM bike_trips", _STATION_IDS
        ),
        _foreign_key_check_sql(
            "trip_to", "SELECT to_station_id FROM bike_trips", _STATION_IDS
        ),
        _foreign_key_check_sql(
            "crew_title", "SELECT tconst FROM title_crew", _TITLE_KEYS
        ),
        _foreign_key_check_sql(
            "rating_title", "SELECT tconst FROM title_ratings", _TITLE_KEYS
        ),
        _foreign_key_check_sql(
            "director_name",
            r"""
            SELECT unnest(string_split(directors, ','))
            FROM title_crew WHERE directors NOT IN ('', '\N')
            """,
            "SELECT nconst FROM name_basics",
        ),
    ]
)
