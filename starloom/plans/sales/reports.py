"""Read-only reports over the five stored tables of the sales star schema.

An axis is ``year``, ``month``, ``day`` or a dimension attribute, such as ``date.quarter``,
``product.brand`` or ``store.region``. To roll up or drill down, pass a coarser or finer axis. To
slice or dice, filter one or more axes with ``keep``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.operators.olap import Cube, StarSchema
from starloom.operators.reports import union_labelled_reports
from starloom.plans.sales.star import read_star, revenue_cube
from starloom.sources.warehouse import Warehouse


def revenue_cells(
    warehouse: Warehouse,
    axes: Sequence[str],
    keep: Mapping[str, Sequence] | None = None,
    top: int | None = None,
) -> DataFrame:
    """Aggregate revenue from the stored star schema along the given axes.

    ``keep`` filters axes to the listed values, e.g. ``{"product.product_type": ["PROMO"]}``.
    ``top`` limits the result to that many cells, ranked by revenue.
    """
    cube = _build_filtered_cube(read_star(warehouse), axes, keep)
    return cube.cells() if top is None else cube.top(top)


def revenue_reports(warehouse: Warehouse, reports: Mapping[str, Mapping]) -> DataFrame:
    """Run named reports on the stored star schema and union the full results, padded with nulls.

    Each report specifies ``axes`` and an optional ``keep`` filter, e.g.
    ``{"promo": {"axes": ["month"], "keep": {"product.product_type": ["PROMO"]}}}``.
    """
    star = read_star(warehouse)
    results = {
        name: _build_filtered_cube(star, **spec).cells()
        for name, spec in reports.items()
    }
    return union_labelled_reports(results, "report")


def revenue_totals(
    warehouse: Warehouse, sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate revenue for named grouping sets in a single scan of the stored fact table."""
    axes = list(
        dict.fromkeys(axis for grouping_set in sets.values() for axis in grouping_set)
    )
    return revenue_cube(read_star(warehouse), axes).grouping_sets(sets)


def _build_filtered_cube(
    star: StarSchema, axes: Sequence[str], keep: Mapping | None = None
) -> Cube:
    return revenue_cube(star, axes).dice(keep or {})
