import random

import pytest

from starloom.operators import components
from starloom.operators.components import connected_components
from starloom.session import using_settings
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    brute_force_connected_components,
    create_df,
    collect_sorted_rows,
)


def generate_shuffled_chain(length):
    nodes = [f"n{n}" for n in range(length)]
    random.Random(5).shuffle(nodes)
    return list(zip(nodes, nodes[1:]))


def generate_sparse_graph(size):
    rng = random.Random(6)
    return [
        (f"é{rng.randrange(size)}", f"é{rng.randrange(size)}") for _ in range(size // 2)
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [("a", "a"), ("b", None), ("🎶", "\uffff"), ("\uffff", "🎶"), ("", " ")],
        generate_shuffled_chain(1500),
        [(f"{n:04}", f"{n + 1:04}") for n in range(1000)],
        generate_sparse_graph(1500) + [("zhub", f"leaf{n}") for n in range(700)],
    ],
    ids=["empty", "odd", "shuffled chain", "sorted chain", "sparse with a hub"],
)
def test_connected_components_match_brute_force(spark, edges):
    with using_settings(spark, LARGE_DATA_CONF):
        components_df = connected_components(
            create_df(spark, "a STRING, b STRING", edges), "a", "b"
        )
    valid_edges = [(a, b) for a, b in edges if b is not None and a != b]
    assert collect_sorted_rows(components_df) == sorted(
        brute_force_connected_components(valid_edges).items()
    )


def test_large_star_small_star_iteration_does_not_broadcast(spark):
    edges_df = create_df(spark, "high INT, low INT", [(2, 1), (3, 2)])
    updated_edges_df = components._small_star(components._large_star(edges_df))
    assert "BroadcastExchange" not in get_final_plan(updated_edges_df)
    assert collect_sorted_rows(updated_edges_df) == [(2, 1), (3, 1)]
