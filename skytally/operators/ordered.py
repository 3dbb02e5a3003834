"""Skew-tolerant window functions: running aggregates, lag and lead over groups of any size.

A Spark window sorts each group in one task, which fails when one flight or airport holds a large
share of the rows. :class:`OrderedGroups` range-partitions such groups into slices, runs the window
in each slice, and propagates a one-row summary of every slice to the others. Slice boundaries are
sampled but only affect how work is distributed: the result always equals that of a plain window.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skytally.functions.columns import ColumnOrName, as_column
from skytally.operators.joins import null_safe_join
from skytally.operators.skew import (
    SKEW_THRESHOLD_SLICES,
    get_shuffle_partitions,
    get_slice_rows,
)

MAX_SLICE_BOUNDARIES = 16_384
# On a large cluster, this many tasks limit the sample first, bounding the input to the final merge.
_SAMPLE_MERGERS = 64

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class WindowMeasure(ABC):
    """A window function that can be computed in slices. Null values are skipped."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def over_rows(self, name: str, window: WindowSpec) -> Column:
        """Compute a row's partial result from the values in its own slice."""

    @abstractmethod
    def summarise(self, name: str, sort_key: Column) -> Column:
        """Aggregate a slice's values into the summary that the other slices need."""

    @abstractmethod
    def over_slices(self, name: str, window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's slice summaries."""

    @abstractmethod
    def combine(self, local: Column, carried: Column) -> Column:
        """Combine the slice-local result with the carried value. Either may be null."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningSum(WindowMeasure):
    """The sum of the group's values up to and including the current row."""

    def over_rows(self, name, window):
        return F.sum(name).over(_cumulative_frame(window))

    def summarise(self, name, sort_key):
        return F.sum(name)

    def over_slices(self, name, window):
        return F.sum(name).over(_preceding_frame(window))

    def combine(self, local, carried):
        return F.coalesce(local + carried, local, carried)


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))


class RunningMin(WindowMeasure):
    """The minimum of the group's values up to and including the current row."""

    def over_rows(self, name, window):
        return F.min(name).over(_cumulative_frame(window))

    def summarise(self, name, sort_key):
        return F.min(name)

    def over_slices(self, name, window):
        return F.min(name).over(_preceding_frame(window))

    def combine(self, local, carried):
        return F.least(local, carried)


class PrecedingMax(WindowMeasure):
    """The maximum of the group's values before the current row."""

    def over_rows(self, name, window):
        return F.max(name).over(_preceding_frame(window))

    def summarise(self, name, sort_key):
        return F.max(name)

    over_slices = over_rows

    def combine(self, local, carried):
        return F.greatest(local, carried)


class GroupSum(WindowMeasure):
    """The sum of all the group's values."""

    def over_rows(self, name, window):
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(unbounded_frame)

    def summarise(self, name, sort_key):
        return F.sum(name)

    over_slices = over_rows

    def combine(self, local, carried):
        return F.coalesce(carried, local)


class PreviousValue(WindowMeasure):
    """The last non-null value before the current row. Wrap values in a struct to include nulls."""

    def over_rows(self, name, window):
        return F.expr(f"lag(`{name}`) ignore nulls").over(window)

    def summarise(self, name, sort_key):
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))

    over_slices = over_rows

    def combine(self, local, carried):
        return F.coalesce(local, carried)


class NextValue(WindowMeasure):
    """The first non-null value after the current row. Wrap values in a struct to include nulls."""

    def over_rows(self, name, window):
        return F.expr(f"lead(`{name}`) ignore nulls").over(window)

    def summarise(self, name, sort_key):
        return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key))

    over_slices = over_rows

    def combine(self, local, carried):
        return F.coalesce(local, carried)


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted lower bounds of the slices, each a JSON object of the key and order columns."""

    places: list[str]
    schema: StructType

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        by: Sequence[str],
    ) -> SliceBoundaries | None:
        """Sample up to ``MAX_SLICE_BOUNDARIES`` boundaries for the skewed groups in ``rows``.

        A group is split at each of its sampled rows, so slices are similar in size regardless of
        group size. The sample is sized so that a group within one task's share of the rows is not
        split. Returns None if no group is skewed.
        """
        spark = rows.sparkSession
        sample_size = SKEW_THRESHOLD_SLICES * get_shuffle_partitions(spark)
        sorted_boundaries = F.sort_array(F.flatten(F.collect_list("places")))
        hashed_df = rows.withColumn("_lot", F.shiftrightunsigned(F.xxhash64(*by), 2))
        sampled_df = hashed_df.filter(F.col("_lot") < 2**62 // get_slice_rows(spark))
        if get_shuffle_partitions(spark) > _SAMPLE_MERGERS:
            sampled_df = sampled_df.repartition(_SAMPLE_MERGERS, "_lot")
        (boundaries,) = (
            sampled_df.orderBy("_lot")
            .limit(min(sample_size, MAX_SLICE_BOUNDARIES))
            .groupBy(*keys)
            .agg(F.collect_set(F.struct(*keys, *order_by)).alias("places"))
            .filter(F.size("places") >= SKEW_THRESHOLD_SLICES)
            .agg(
                F.transform(
                    sorted_boundaries,
                    lambda boundary: F.to_json(boundary, _JSON_TIMESTAMP_OPTIONS),
                )
            )
            .first()
        )
        return (
            cls(boundaries, rows.select(*keys, *order_by).schema.toNullable())
            if boundaries
            else None
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the boundaries as a DataFrame."""
        return spark.range(1, numPartitions=1).select(
            F.inline(self._array(self.places))
        )

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the slice index as ``output_col``: the number of boundaries at or before the row.

        Uses a binary search that computes one bit of the index per projection. Unlike a loop in a
        higher-order function, this supports code generation.
        """
        sort_key = F.struct(*self.schema.names).cast(self.schema)
        rows = rows.withColumns({"_place": sort_key, output_col: F.lit(0)})
        for bit in reversed(range(len(self.places).bit_length())):
            midpoints = self._array(self.places[2**bit - 1 :: 2 ** (bit + 1)])
            bit_value = F.when(
                F.get(midpoints, output_col) <= F.col("_place"), 1
            ).otherwise(0)
            rows = rows.withColumn(output_col, 2 * F.col(output_col) + bit_value)
        return rows.drop("_place")

    def _array(self, boundaries: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.schema),
            _JSON_TIMESTAMP_OPTIONS,
        )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    Together these columns must uniquely identify a row. Without ``keys``, the whole table is one
    group. Use :meth:`of` unless all groups are known to be small, in which case :meth:`scan` is a
    plain window.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        boundaries: SliceBoundaries | None = None,
    ):
        self._keys = list(keys)
        self._order_by = list(order_by)
        self._cuts = boundaries
        self._slice = f"_slice_{uuid.uuid4().hex[:8]}"

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_by: Sequence[str] | None = None,
    ) -> OrderedGroups:
        """Build the groups for ``rows``, running one small job to find and slice the skewed ones.

        Rows are sampled by a hash of the ``sample_by`` columns. Passing the underlying table's key
        lets Spark sample during the file scan, before any join or shuffle that ``rows`` needs.
        """
        boundaries = SliceBoundaries.sample(
            rows, keys, order_by, by=sample_by or [*keys, *order_by]
        )
        return cls(keys, order_by, boundaries)

    @property
    def is_sliced(self) -> bool:
        """Whether any group was large enough to be split into slices."""
        return self._cuts is not None

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to ``rows``, which must contain the key and order columns.

        Sliced output keeps the slice index column, so scanning it again needs no extra shuffle.
        """
        rows = rows.withColumns(
            {name: measure.value for name, measure in measures.items()}
        )
        if not self.is_sliced:
            return self._over_rows(rows, self._keys, measures)

        if self._slice not in rows.columns:
            rows = self._cuts.number(rows, self._slice)
        slice_keys = [*self._keys, self._slice]
        # Only sliced groups are summarised, which limits the broadcast to two rows per boundary.
        carried_df = F.broadcast(self._carried(rows, measures))
        local_df = self._over_rows(rows, slice_keys, measures)
        joined_df = null_safe_join(local_df, carried_df, slice_keys, "left")
        result_cols = {
            name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        return joined_df.withColumns(result_cols).drop(
            *(f"_carried_{name}" for name in measures)
        )

    def _over_rows(
        self, rows: DataFrame, keys: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order_by)
        return rows.withColumns(
            {name: m.over_rows(name, window) for name, m in measures.items()}
        )

    def _carried(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Return one row per slice of each sliced group, with the values carried from the others."""
        if self._keys:
            sliced_group_keys = F.broadcast(
                self._cuts.rows(rows.sparkSession).select(self._keys)
            )
            rows = null_safe_join(rows, sliced_group_keys, self._keys, "left_semi")
        sort_key = F.struct(*self._order_by)
        summaries = rows.groupBy(*self._keys, self._slice).agg(
            *(m.summarise(name, sort_key).alias(name) for name, m in measures.items())
        )
        window = Window.partitionBy(*self._keys).orderBy(self._slice)
        carried_cols = {
            f"_carried_{name}": m.over_slices(name, window)
            for name, m in measures.items()
        }
        return summaries.withColumns(carried_cols).drop(*measures)
