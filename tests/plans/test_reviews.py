from collections import Counter

from starloom.plans.reviews import columnar, queries
from starloom.plans.reviews.families import product_families
from tests.support import (
    get_final_plan,
    brute_force_connected_components,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    write_file,
)


def test_convert_reviews_appends_files_and_parses_ids_into_array(warehouse, tmp_path):
    template = 'C1,1998-01-01,5,0,0,{},"Two\nlines",1,Book,,,{}'
    first_path = write_file(
        tmp_path / "1.csv",
        template.format("P1", '"{A,B}"'),
        template.format("P2", "{}"),
    )
    second_path = write_file(tmp_path / "2.csv", template.format("P3", "{A"))
    columnar.convert_reviews(warehouse, [second_path])
    columnar.convert_reviews(warehouse, [first_path, second_path])
    reviews_df = warehouse.read("reviews")
    assert collect_sorted_rows(
        reviews_df.select("product_id", "product_title", "similar_product_ids")
    ) == [
        ("P1", "Two\nlines", ["A", "B"]),
        ("P2", "Two\nlines", []),
        ("P3", "Two\nlines", None),
    ]
    assert all(file.endswith(".zstd.parquet") for file in reviews_df.inputFiles())


def test_families_match_brute_force_connected_components(spark, data_dir):
    sql = "SELECT product_id, similar_product_ids FROM product_reviews WHERE product_id <> ''"
    products, similar_id_lists = run_duckdb_sql(sql, data_dir).to_pydict().values()
    edges = [(product, product) for product in products]
    for product, raw_ids in zip(products, similar_id_lists):
        if raw_ids and raw_ids.startswith("{") and raw_ids.endswith("}"):
            edges += [
                (product, similar_id)
                for similar_id in raw_ids[1:-1].split(",")
                if similar_id
            ]
    family_by_product = brute_force_connected_components(edges)
    family_sizes = Counter(family_by_product.values())
    review_counts = Counter(map(family_by_product.get, products))
    assert collect_sorted_rows(
        queries.review_product_families(spark, data_dir)
    ) == sorted(
        (product, family, family_sizes[family], review_counts[family])
        for product, family in family_by_product.items()
    )


def test_family_totals_are_not_broadcast(spark):
    schema = "product_id STRING, similar_product_ids ARRAY<STRING>"
    families_df = product_families(
        create_df(spark, schema, [("B", ["A"]), ("B", []), ("C", None)])
    )
    assert "BroadcastExchange" not in get_final_plan(families_df)
    assert collect_sorted_rows(families_df) == [
        ("A", "A", 2, 2),
        ("B", "A", 2, 2),
        ("C", "C", 1, 1),
    ]
