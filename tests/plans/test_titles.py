import pytest

from starloom.operators.quality import DataQualityError
from starloom.plans.titles import loads, questions
from starloom.plans.titles.wide_table import TITLE_DETAILS
from tests.support import create_df, collect_sorted_rows, write_file

TITLE_BASICS_HEADER = "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres"


def write_sources(source_dir, *extra_titles):
    # All titles and people, including the malformed values, are synthetic test data.
    files = {
        "title_basics": [
            TITLE_BASICS_HEADER,
            r't1|movie|"Open quote|' + "x" * 201 + r"|0|1999|\N|long|Drama,Thriller",
            r"t2|short|Unknown crew|U|0|\N|soon|5|\N",
            *extra_titles,
        ],
        "title_crew": [
            "tconst|directors|writers",
            r"t1|n2,nx,n1,n3,n2,n1,n1,n2|\N",
            "t2|nx|",
        ],
        "name_basics": [
            "nconst|primaryName|birthYear",
            "n1|Lee, Jr.|1",
            "n2|Kim|2",
            r"n3|\N|3",
        ],
        "title_ratings": ["tconst|averageRating|numVotes", "t1|8.5|-4", "t9|1.0|-1"],
    }
    for name, lines in files.items():
        write_file(
            source_dir / f"{name}.tsv", *[line.replace("|", "\t") for line in lines]
        )
    return str(source_dir)


def test_build_wide_table_overwrites_previous_output(spark, tmp_path):
    loads.build_wide_table(spark, write_sources(tmp_path), str(tmp_path))
    source_dir = write_sources(tmp_path, r"t3|movie|No crew|N|1|2020|2021|90|Drama")
    details_df = spark.read.parquet(
        loads.build_wide_table(spark, source_dir, str(tmp_path))
    )
    assert details_df.schema == TITLE_DETAILS.schema
    crews_df = details_df.select(
        "title_key", "directors", "writers", "has_writers", "num_directors"
    )
    assert collect_sorted_rows(crews_df) == [
        ("t1", "Kim, Lee, Jr., Kim, Lee, Jr., Lee, Jr.", None, False, 8),
        ("t2", "", None, False, 1),
        ("t3", None, None, None, None),
    ]
    row = details_df.filter("title_key = 't1'").first()
    assert (row.primary_title, row.original_title) == ('"Open quote', "x" * 200)
    assert (row.runtime_minutes, row.average_rating, row.num_of_genres) == (
        None,
        8.5,
        2,
    )


def test_enforcing_load_reports_failed_quality_check(spark, warehouse, tmp_path):
    table_path = loads.build_wide_table(spark, write_sources(tmp_path), str(tmp_path))
    with pytest.raises(
        DataQualityError, match="non_negative, column_name=num_votes, observed=1$"
    ):
        loads.load_wide_table(warehouse, table_path, enforcing=True)


def test_queries_read_from_build_output_or_warehouse(spark, warehouse, tmp_path):
    table_path = loads.build_wide_table(spark, write_sources(tmp_path), str(tmp_path))
    loads.load_wide_table(warehouse, table_path)
    for base_dir in (str(tmp_path), warehouse.location):
        assert collect_sorted_rows(
            questions.stored_movies_per_year(spark, base_dir)
        ) == [(1999, 1)]
        assert (
            questions.stored_best_rated(spark, base_dir, "Thriller").first().title_key
            == "t1"
        )
        shorts_df = questions.stored_genre_report(spark, base_dir, "short")
        assert collect_sorted_rows(shorts_df) == [
            (None, None, 1, 0, 1, None, None, None)
        ]


def test_daily_load_appends_only_new_titles(warehouse, tmp_path):
    loads.append_daily(warehouse, write_sources(tmp_path), load_number=1)
    source_dir = write_sources(tmp_path, r"t3|movie|New|N|0|1999|\N|90|Drama")
    for load_number in (2, 3):
        loads.append_daily(warehouse, source_dir, load_number)
    titles_df = warehouse.read("daily_titles").select(
        "title_key", "release_year", "load_number"
    )
    assert collect_sorted_rows(titles_df) == [
        ("t1", 1999, 1),
        ("t2", None, 1),
        ("t3", 1999, 2),
    ]
    matches_df = questions.search_stored(warehouse, "NEW", "daily_titles")
    assert collect_sorted_rows(matches_df) == [("t3", "New", "movie", 90, None)]


def test_search_is_literal_and_case_insensitive_for_ascii_only(spark):
    titles = ["100% É", "100% é", "1000 é", "A.B", "axb"]
    details_df = create_df(
        spark, TITLE_DETAILS.columns, [{"primary_title": t} for t in titles]
    )
    for search_term, expected in [("0% é", "100% é"), ("a.b", "A.B")]:
        assert collect_sorted_rows(
            questions.search(details_df, search_term).select("primary_title")
        ) == [(expected,)]


def test_minimum_rating_is_inclusive(spark):
    movie = {
        "title_key": "t1",
        "title_type": "movie",
        "genres": "War",
        "average_rating": 8.2,
    }
    details_df = create_df(spark, TITLE_DETAILS.columns, [movie])
    assert questions.best_rated_movies(details_df, "War", 8.2, 5).count() == 1
