"""Independent DuckDB SQL that defines the expected results of this package's queries."""

_INTEGER = "'^ *([+-]?[0-9]+) *$'"
_DECIMAL = r"'^ *([+-]?[0-9]+(\.[0-9]+)?) *$'"

_SOURCES = rf"""
    basics AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') AS "\0" FROM title_basics),
    crew AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') AS "\0" FROM title_crew),
    people AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') AS "\0" FROM name_basics),
    credits AS (
        SELECT tconst, crew_role, unnest(string_split(ids, ',')) AS nconst,
               generate_subscripts(string_split(ids, ','), 1) AS place
        FROM (UNPIVOT crew ON directors, writers INTO NAME crew_role VALUE ids)
    ),
    crew_names AS (
        SELECT tconst AS title_key, crew_role, count(*)::INT AS listed,
               count(primaryname)::INT AS resolved,
               coalesce(array_to_string(
                   (list(primaryname ORDER BY place) FILTER (primaryname IS NOT NULL))[1:5], ', '
               ), '') AS names
        FROM credits LEFT JOIN people USING (nconst) GROUP BY tconst, crew_role
    ),
    wide AS (
        SELECT b.tconst AS title_key, substring(primarytitle, 1, 200) AS primary_title,
               substring(originaltitle, 1, 200) AS original_title, titletype AS title_type,
               d.names AS directors, w.names AS writers, genres,
               if(c.tconst IS NULL, NULL, c.directors IS NOT NULL) AS has_directors,
               if(c.tconst IS NULL, NULL, c.writers IS NOT NULL) AS has_writers,
               endyear IS NOT NULL AS has_ended,
               coalesce(len(string_split(genres, ',')), 0)::INT AS num_of_genres,
               TRY_CAST(regexp_extract(startyear, {_INTEGER}, 1) AS INT) AS release_year,
               TRY_CAST(regexp_extract(endyear, {_INTEGER}, 1) AS INT) AS end_year,
               TRY_CAST(regexp_extract(averagerating, {_DECIMAL}, 1) AS FLOAT) AS average_rating,
               TRY_CAST(regexp_extract(numvotes, {_INTEGER}, 1) AS INT) AS num_votes,
               TRY_CAST(regexp_extract(runtimeminutes, {_INTEGER}, 1) AS INT) AS runtime_minutes,
               if(c.tconst IS NULL, NULL, coalesce(d.listed, 0)) AS num_directors,
               if(c.tconst IS NULL, NULL, coalesce(w.listed, 0)) AS num_writers
        FROM basics b
        LEFT JOIN crew c ON c.tconst = b.tconst
        LEFT JOIN crew_names d ON d.title_key = b.tconst AND d.crew_role = 'directors'
        LEFT JOIN crew_names w ON w.title_key = b.tconst AND w.crew_role = 'writers'
        LEFT JOIN title_ratings r ON r.tconst = b.tconst
    ),
    title_genres AS (
        SELECT tconst, unnest(string_split(genres, ',')) AS genre,
               generate_subscripts(string_split(genres, ','), 1)::INT AS place
        FROM basics
    )
"""

TITLE_DETAILS = f"WITH {_SOURCES} SELECT * FROM wide"

TITLE_CREW_NAMES = f"WITH {_SOURCES} SELECT * FROM crew_names"

TITLE_FEATURES = f"""
    WITH {_SOURCES}
    SELECT title_key, titletype = 'tvEpisode' AS is_tv_episode, isadult = '1' AS is_adult,
           num_of_genres, has_ended, release_year
    FROM wide JOIN basics ON title_key = tconst
"""

TITLE_STORED_REPORT = f"""
    WITH {_SOURCES}, by_genre AS (
        SELECT *, unnest(coalesce(list_distinct(string_split(genres, ',')), [NULL])) AS genre
        FROM (
            SELECT *, count(*) OVER (PARTITION BY release_year) AS year_movies
            FROM wide WHERE title_type = 'movie'
        )
    )
    SELECT release_year, genre, count(*) OVER cell AS movies,
           count(*) FILTER (average_rating >= 8) OVER cell AS high_rated, year_movies,
           if(average_rating IS NULL, NULL, title_key) AS best_key,
           if(average_rating IS NULL, NULL, primary_title) AS best_title,
           average_rating AS best_rating
    FROM by_genre
    WINDOW cell AS (PARTITION BY release_year, genre)
    QUALIFY row_number() OVER (cell ORDER BY average_rating DESC, num_votes DESC, title_key) = 1
"""

TITLE_SEARCH = f"""
    WITH {_SOURCES}
    SELECT title_key, primary_title, title_type, runtime_minutes, writers
    FROM wide WHERE contains(lower(primary_title), 'drumel thavir')
"""

TOP_RATED_THRILLERS = f"""
    WITH {_SOURCES}
    SELECT row_number() OVER (ORDER BY average_rating DESC, num_votes DESC, title_key)::INT
               AS position,
           title_key, primary_title, average_rating, num_votes
    FROM wide
    WHERE title_type = 'movie' AND average_rating >= 8
      AND list_contains(string_split(genres, ','), 'Thriller')
    ORDER BY 1 LIMIT 100
"""

MOVIES_PER_YEAR = f"""
    WITH {_SOURCES}
    SELECT release_year, count(*) AS movies FROM wide WHERE title_type = 'movie' GROUP BY 1
"""

TITLE_WAREHOUSE_LOAD = f"""
    WITH {_SOURCES}
    SELECT *, if(check_name = 'has_rows', observed > 0, observed = 0) AS passed
    FROM (
        SELECT 'has_rows' AS check_name, '*' AS column_name, count(*) AS observed FROM wide
        UNION ALL SELECT 'not_null', 'title_key', count(*) - count(title_key) FROM wide
        UNION ALL SELECT 'not_null', 'primary_title', count(*) - count(primary_title) FROM wide
        UNION ALL SELECT 'not_null', 'original_title', count(*) - count(original_title) FROM wide
        UNION ALL SELECT 'not_null', 'title_type', count(*) - count(title_type) FROM wide
        UNION ALL SELECT 'non_negative', 'average_rating', count(*) FILTER (average_rating < 0)
                  FROM wide
        UNION ALL SELECT 'non_negative', 'num_votes', count(*) FILTER (num_votes < 0) FROM wide
    )
"""

TITLE_DAILY_APPEND = f"""
    WITH {_SOURCES}
    SELECT title_key, primary_title, release_year,
           CASE WHEN release_year < 2015 THEN 1 ELSE 2 END AS load_number
    FROM wide
"""

NORMALIZE_1NF = f"""
    WITH {_SOURCES}
    SELECT tconst AS title_key, place AS position, genre, primarytitle AS primary_title,
           titletype AS title_type
    FROM title_genres JOIN basics USING (tconst)
"""

NORMALIZE_3NF = f"""
    WITH {_SOURCES},
    types AS (
        SELECT titletype, row_number() OVER (ORDER BY min(tconst)) AS type_id
        FROM basics WHERE titletype IS NOT NULL GROUP BY titletype
    ),
    items AS (SELECT *, row_number() OVER (ORDER BY tconst, place) AS item_id FROM title_genres)
    SELECT tconst AS title_key, item_id, primarytitle AS primary_title, type_id,
           titletype AS title_type, genre
    FROM basics LEFT JOIN types USING (titletype) LEFT JOIN items USING (tconst)
"""
