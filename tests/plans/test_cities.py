from starloom.plans.cities import files
from starloom.sources.delimited import read_delimited
from tests.support import collect_sorted_rows, write_file

# Synthetic WKT points, some malformed, mapped to the expected (longitude, latitude).
WKT_POINT_CASES = {
    "POINT(139.7 -35)": ("139.7", "-35.0"),
    "point (1 2 3) (4 5)": ("1.0", "2.0"),
    "POINT(1  2)": ("1.0", None),
    "POINT(east 2)": (None, "2.0"),
    "POINT(1,2)": (None, None),
    "POINT(1 2": (None, None),
    "": (None, None),
}


def test_parses_wkt_points_into_longitude_and_latitude(spark, tmp_path):
    lines = [f'{n},"{point}"' for n, point in enumerate(WKT_POINT_CASES)]
    source = write_file(tmp_path / "cities.csv", "id,coords", *lines)
    files.split_coordinates(spark, source, str(tmp_path / "out"))
    output_df = read_delimited(spark, str(tmp_path / "out"))
    assert output_df.columns == ["id", "longitude", "latitude"]
    assert collect_sorted_rows(output_df) == [
        (str(n), *coords) for n, coords in enumerate(WKT_POINT_CASES.values())
    ]


def test_balanced_and_partitioned_outputs_preserve_all_rows(spark, tmp_path):
    lines = [f"{n},{2017 if n % 10 else ''}" for n in range(300)]
    source = write_file(tmp_path / "cities.csv", "id,year", *lines)
    files.repartition_files(spark, source, str(tmp_path), "year", 3)
    row_counts = [
        len(file.read_text().splitlines()) - 1
        for file in tmp_path.glob("balanced/*.csv")
    ]
    assert row_counts == [100, 100, 100]
    partitioned_df = read_delimited(spark, str(tmp_path / "in_folders"))
    assert collect_sorted_rows(partitioned_df.groupBy("year").count()) == [
        (2017, 270),
        (None, 30),
    ]
