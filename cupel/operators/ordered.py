"""Order-dependent work per key, without sorting all rows of a hot key in one task.

A plain window sends every row of a key to one task, and a single order, customer or topic partition may hold a large
share of a table. ``Timeline`` is the plain window, ``SlicedTimeline`` gives the same results for keys of any size at
the price of more shuffles, and ``along_timelines`` sends each key the way that suits it.

The ordering column must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null, column, quoted
from cupel.operators.joins import lookup
from cupel.operators.skew import SLICE, find_hot_keys, build_range_slicer

_Function = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Each key's rows in the order of a column. Any number of steps along it share one shuffle and one sort."""

    keys: Sequence[str]
    order_by: str

    def with_previous(
        self, rows: DataFrame, values: Mapping[str, Column], keep: Column | None = None
    ) -> DataFrame:
        """Add, under each name in ``values``, that value in the key's previous row; null in its first.

        ``order_by`` is unique within a key. ``keep`` filters the result, as early as the plan allows.
        """
        return self._with_neighbour(
            rows, values, F.lit(True) if keep is None else keep, F.lag
        )

    def with_next(
        self, rows: DataFrame, values: Mapping[str, Column], keep: Column | None = None
    ) -> DataFrame:
        """Like ``with_previous``, for the key's next row."""
        return self._with_neighbour(
            rows, values, F.lit(True) if keep is None else keep, F.lead
        )

    def with_running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the greatest ``value`` among the key's rows at or before each row. Keys must not be null."""
        return self._with_running(rows, name, value, F.max, F.greatest)

    def with_running_count(self, rows: DataFrame, name: str) -> DataFrame:
        """Number each key's rows from 1. Keys must not be null, and ``order_by`` is unique within a key."""
        return self._with_running(
            rows, name, F.lit(1), F.sum, lambda own, before: own + F.zeroifnull(before)
        )

    def _window(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*map(quoted, self.keys), *within).orderBy(
            column(self.order_by)
        )

    def _with_neighbour(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        keep: Column,
        shift: _Function,
    ) -> DataFrame:
        return rows.withColumns(
            {name: shift(value).over(self._window()) for name, value in values.items()}
        ).filter(keep)

    def _with_running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        aggregate: _Function,
        combine: Callable[..., Column],
    ) -> DataFrame:
        return rows.withColumn(name, aggregate(value).over(self._window()))


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline that cuts each key's rows into slices of the ordering column, a few thousand at most.

    Slices are worked on independently, and at most two rows per slice meet in one place to carry values across the
    cuts.
    """

    with_slice: Callable[[DataFrame], DataFrame]

    @classmethod
    def over(
        cls, rows: DataFrame, keys: Sequence[str], order_by: str
    ) -> SlicedTimeline:
        """A timeline whose slices divide ``rows`` evenly. Finding them runs a job at once."""
        return cls(keys, order_by, build_range_slicer(rows, order_by))

    def with_running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """No slice can part the rows at one position, so they are reduced to one and get the result by a join."""
        place = [*self.keys, self.order_by]
        places = rows.groupBy(*map(quoted, place)).agg(F.max(value).alias("_own"))
        return lookup(
            rows,
            super().with_running_max(places, name, F.col("_own")).drop("_own"),
            place,
        )

    def _with_neighbour(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        keep: Column,
        shift: _Function,
    ) -> DataFrame:
        position = column(self.order_by)
        in_slice = self._window(SLICE)
        is_inner = (
            F.lag(position).over(in_slice).isNotNull()
            & F.lead(position).over(in_slice).isNotNull()
        )
        within_slices = {
            **{name: shift(value).over(in_slice) for name, value in values.items()},
            "_settled": shift(position).over(in_slice).isNotNull(),
            "_lane": F.when(is_inner, F.col(SLICE)),
        }
        # The first and last rows of all of a key's slices share the null lane, where they meet their neighbours.
        across_slices = {
            name: F.when(F.col("_settled"), column(name)).otherwise(
                shift(value).over(self._window("_lane"))
            )
            for name, value in values.items()
        }
        return (
            self.with_slice(rows)
            .withColumns(within_slices)
            .filter(F.col("_lane").isNull() | keep)
            .withColumns(across_slices)
            .drop(SLICE, "_settled", "_lane")
            .filter(keep)
        )

    def _with_running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        aggregate: _Function,
        combine: Callable[..., Column],
    ) -> DataFrame:
        sliced = self.with_slice(rows)
        earlier_slices = (
            self._window().orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        )
        carried = (
            sliced.groupBy(*map(quoted, self.keys), SLICE)
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(F.col("_carried")).over(earlier_slices))
            .filter(F.col("_carried").isNotNull())
        )
        so_far = combine(aggregate(value).over(self._window(SLICE)), F.col("_carried"))
        joined = sliced.join(carried, [*self.keys, SLICE], "left")
        return joined.select(*map(quoted, rows.columns), so_far.alias(name))


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    work: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``work``, which treats each key on its own, to the ordinary keys and the hot ones, and unite the results.

    The rows of ordinary keys are shuffled once, whatever ``work`` then groups or orders within a key. Finding the hot
    keys runs a job at once, so ``rows`` should be cheap to read.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return work(rows.repartition(*map(quoted, keys)), Timeline(keys, order_by))
    ordinary = rows.filter(~is_hot).repartition(*map(quoted, keys))
    hot = rows.filter(is_hot)
    return work(ordinary, Timeline(keys, order_by)).unionByName(
        work(hot, SlicedTimeline.over(hot, keys, order_by))
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Give each row the other columns of its key's latest version whose ``since`` is at or before the row's ``at``.

    Rows without such a version get nulls. Both sides are merged into one timeline per key along which the latest
    version is carried forward, so the work grows with rows plus versions and not with their product. Both
    sides are read more than once.
    """
    key_columns = [quoted(key) for key in keys]
    carried = [
        since,
        *(name for name in versions.columns if name not in (*keys, since)),
    ]
    own = [name for name in rows.columns if name not in keys]
    questions = rows.select(
        *key_columns, column(at).alias("_at"), F.struct(*map(quoted, own)).alias("_row")
    )
    answers = versions.filter(all_not_null([*keys, since])).select(
        *key_columns,
        column(since).alias("_at"),
        F.struct(*map(quoted, carried)).alias("_version"),
    )

    def carry_forward(merged: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_running_max(merged, "_match", F.col("_version")).filter(
            F.col("_row").isNotNull()
        )

    return apply_over_timelines(
        questions.unionByName(answers, allowMissingColumns=True),
        keys,
        "_at",
        carry_forward,
    ).select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in rows.columns
        ),
        *(f"_match.{quoted(name)}" for name in carried),
    )
