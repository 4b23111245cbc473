"""OLAP cubes over a star schema: slice, dice, roll up, drill down and subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping_id, when

from starloom.operators.ranking import descending_sort_order, top_k
from starloom.operators.reports import union_labelled_reports


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its named dimensions, each unique on its key.

    Attributes:
        parents: The parent table for each foreign key that has not been validated yet. Dimensions
            contain only valid keys, so joining one makes its foreign key check unnecessary.
        keys: Join key overrides by dimension name. The default is ``<name>_key``.
    """

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]
    parents: Mapping[str, DataFrame] = field(default_factory=dict)
    keys: Mapping[str, str] = field(default_factory=dict)

    def joined(self, dimension_names: Sequence[str] = ()) -> DataFrame:
        """Return the valid fact rows, aliased ``fact``, joined to the named dimensions in order.

        Remaining foreign keys are checked last, after filtered dimensions reduce the row count.
        """
        df = self.fact.alias("fact")
        for name in dimension_names:
            df = df.join(self.dimensions[name].alias(name), self._key(name))
        for name, parent_df in self.parents.items():
            if name not in dimension_names:
                df = df.join(parent_df.select(self._key(name)), self._key(name))
        return df

    def _key(self, name: str) -> str:
        return self.keys.get(name, f"{name}_key")


@dataclass(frozen=True)
class Cube:
    """A cube that sums one measure of a star schema along a set of axes.

    An axis is a fact column such as ``month`` or a dimension attribute such as
    ``customer.nation``. The latter is output as ``nation``, or ``customer_nation`` if the name is
    ambiguous. Only referenced dimensions are joined, and unmatched fact rows are dropped.

    Attributes:
        measure: The fact column to sum.
        total: The output column name for the sum.
    """

    star: StarSchema
    axes: Sequence[str]
    measure: str
    total: str
    restrictions: tuple[tuple[str, Sequence[object]], ...] = ()

    def slice(self, axis: str, value: object) -> Cube:
        """Filter one axis to a single value."""
        return self.dice({axis: [value]})

    def dice(self, filters: Mapping[str, Sequence[object]]) -> Cube:
        """Filter each given axis to the listed values."""
        return replace(self, restrictions=(*self.restrictions, *filters.items()))

    def roll_up(self, axis: str, to: str) -> Cube:
        """Replace an axis with a coarser level."""
        axes = list(self.axes)
        axes[axes.index(axis)] = to
        return replace(self, axes=axes)

    def drill_down(self, axis: str, to: str) -> Cube:
        """Break down each value of an axis by a finer level."""
        axes = list(self.axes)
        axes.insert(axes.index(axis) + 1, to)
        return replace(self, axes=axes)

    def cells(self) -> DataFrame:
        """Sum the measure for each combination of axis values that has fact rows."""
        axes_in_join_order = [*(axis for axis, _ in self.restrictions), *self.axes]
        dimension_names = [
            axis.split(".")[0] for axis in axes_in_join_order if "." in axis
        ]
        joined_df = self.star.joined(list(dict.fromkeys(dimension_names)))
        for axis, values in self.restrictions:
            joined_df = joined_df.filter(_resolve_axis_column(axis).isin(list(values)))
        group_columns = [
            _resolve_axis_column(axis).alias(self._label(axis)) for axis in self.axes
        ]
        return joined_df.groupBy(*group_columns).agg(
            F.sum(_resolve_axis_column(self.measure)).alias(self.total)
        )

    def top(self, k: int) -> DataFrame:
        """Return the ``k`` cells with the largest totals."""
        return top_k(self.cells(), descending_sort_order(self.total, *self._labels), k)

    def subtotals(self) -> DataFrame:
        """Compute totals for every subset of the axes from the pre-aggregated cells.

        ``rolled_up`` is the grouping ID: one bit is set per rolled-up axis, with the last axis as
        the least significant bit. It distinguishes subtotal nulls from nulls in the data.
        """
        return (
            self.cells()
            .cube(*self._labels)
            .agg(grouping_id().cast("int").alias("rolled_up"), self._sum_of_cells)
            .select("rolled_up", *self._labels, self.total)
        )

    def grouping_sets(self, sets: Mapping[str, Sequence[str]]) -> DataFrame:
        """Compute totals for the named grouping sets in a single scan of the fact table."""
        set_name = coalesce(
            *[
                when(grouping_id() == self._left_out_bits(group_axes), name)
                for name, group_axes in sets.items()
            ]
        )
        return (
            self.cells()
            .groupingSets(
                [list(map(self._label, group_axes)) for group_axes in sets.values()],
                *self._labels,
            )
            .agg(set_name.alias("grouping_set"), self._sum_of_cells)
            .select("grouping_set", *self._labels, self.total)
        )

    def stacked_reports(self, sets: Mapping[str, Sequence[str]]) -> DataFrame:
        """Compute the :meth:`grouping_sets` result as a null-padded union of separate reports."""
        cells_df = self.cells()
        reports = {
            name: cells_df.groupBy(*map(self._label, group_axes))
            .agg(self._sum_of_cells, count("*").alias("_cells"))
            .filter(col("_cells") > 0)
            for name, group_axes in sets.items()
        }
        return union_labelled_reports(reports, "grouping_set").select(
            "grouping_set", *self._labels, self.total
        )

    def _left_out_bits(self, group_axes: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, axis in enumerate(reversed(self.axes))
            if axis not in group_axes
        )

    def _label(self, axis: str) -> str:
        column_names = [cube_axis.split(".")[-1] for cube_axis in self.axes]
        column_name = axis.split(".")[-1]
        return (
            column_name
            if column_names.count(column_name) == 1
            else axis.replace(".", "_")
        )

    @property
    def _labels(self) -> list[str]:
        return [self._label(axis) for axis in self.axes]

    @property
    def _sum_of_cells(self) -> Column:
        """Sum of the cell totals, cast back to their type because re-summing widens decimals."""
        total_type = self.star.fact.agg(F.sum(self.measure)).schema[0].dataType
        return F.sum(self.total).cast(total_type).alias(self.total)


def _resolve_axis_column(axis: str) -> Column:
    return col(axis if "." in axis else f"fact.{axis}")
