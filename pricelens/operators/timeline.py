"""Ordered calculations per key that stay parallel when one key holds much of the table.

A plain window sends all rows of a key through one task. A ``Timeline`` cuts hot keys into
consecutive slices, runs the window inside each slice, and completes the answer from a summary with
one row per slice. When no key is hot, the plan is exactly that of a plain window::

    Timeline.of(history, ["product_id"], HISTORY_ORDER).compute(
        version=row_number(), before=previous("price", "sale_price")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName
from pricelens.operators.skew import (
    IS_HOT,
    SLICE,
    HotKeySlicing,
    find_hot_keys,
    prepare_with_row_bound,
    repartition_for_parallelism,
)
from pricelens.sources.scratch import materialize


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation in the pieces needed to run it slice by slice."""

    # The answer from the row's own slice, given its ascending and its descending window.
    within_slice: Callable[[WindowSpec, WindowSpec], Column]
    # The aggregate that stands in for a whole slice, given the rows' position.
    summary: Callable[[Column], Column]
    # The aggregate over the summaries of the slices passed so far, the nearest one last.
    across_slices: Callable[[Column], Column]
    # The final answer from the first and the third piece.
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    # Whether a repeated row would change the summary.
    counts_rows: bool = False
    # Whether all of a key's slices count, and not only those passed so far.
    spans_key: bool = False


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _last_non_null(column: Column) -> Column:
    return F.last(column, ignorenulls=True)


def previous_row(*columns: ColumnOrName) -> WindowCalculation:
    """The row before, as a struct of ``columns``. The struct is null only on a key's first row."""
    row = F.struct(*columns)
    return WindowCalculation(
        within_slice=lambda ascending, _: F.lag(row).over(ascending),
        summary=lambda position: F.max_by(row, position),
        across_slices=_last_non_null,
        combine=F.coalesce,
    )


def next_row(*columns: ColumnOrName) -> WindowCalculation:
    """The row after, as a struct of ``columns``. The struct is null only on a key's last row."""
    row = F.struct(*columns)
    return WindowCalculation(
        within_slice=lambda ascending, _: F.lead(row).over(ascending),
        summary=lambda position: F.min_by(row, position),
        across_slices=_last_non_null,
        combine=F.coalesce,
        looks_ahead=True,
    )


def forward_fill(value: Column) -> WindowCalculation:
    """The latest ``value`` that is not null, up to and including each row."""
    return WindowCalculation(
        within_slice=lambda ascending, _: _last_non_null(value).over(
            _cumulative_frame(ascending)
        ),
        summary=lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        across_slices=_last_non_null,
        combine=F.coalesce,
    )


def running_min(value: ColumnOrName, ahead: bool = False) -> WindowCalculation:
    """The least ``value`` up to each row, or with ``ahead`` from each row to the key's last."""
    return WindowCalculation(
        within_slice=lambda up, down: F.min(value).over(
            _cumulative_frame(down if ahead else up)
        ),
        summary=lambda _: F.min(value),
        across_slices=F.min,
        combine=F.least,
        looks_ahead=ahead,
    )


def running_max(value: ColumnOrName) -> WindowCalculation:
    """The greatest ``value`` up to each row."""
    return WindowCalculation(
        within_slice=lambda ascending, _: F.max(value).over(
            _cumulative_frame(ascending)
        ),
        summary=lambda _: F.max(value),
        across_slices=F.max,
        combine=F.greatest,
    )


def running_sum(value: ColumnOrName, ahead: bool = False) -> WindowCalculation:
    """The total of ``value`` up to each row, or with ``ahead`` from it on. Null counts as 0."""
    amount = F.coalesce(value, F.lit(0))
    return WindowCalculation(
        within_slice=lambda up, down: F.sum(amount).over(
            _cumulative_frame(down if ahead else up)
        ),
        summary=lambda _: F.sum(amount),
        across_slices=F.sum,
        combine=lambda own, carried: own + F.coalesce(carried, F.lit(0)),
        looks_ahead=ahead,
        counts_rows=True,
    )


def row_number() -> WindowCalculation:
    """Each row's place within its key, from 1, as a bigint."""
    return running_sum(F.lit(1))


def overall_min(value: ColumnOrName) -> WindowCalculation:
    """The least ``value`` among all of the key's rows."""
    return replace(
        running_min(value),
        within_slice=lambda ascending, _: F.min(value).over(
            _unbounded_frame(ascending)
        ),
        spans_key=True,
    )


def overall_max(value: ColumnOrName) -> WindowCalculation:
    """The greatest ``value`` among all of the key's rows."""
    return replace(
        running_max(value),
        within_slice=lambda ascending, _: F.max(value).over(
            _unbounded_frame(ascending)
        ),
        spans_key=True,
    )


@dataclass(frozen=True)
class Timeline:
    """The rows of each key in a total order. Build one with ``Timeline.of``."""

    _rows: DataFrame
    keys: list[str]
    order: list[str]
    _slicing: HotKeySlicing | None
    _may_hold_copies: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int | None = None,
        may_hold_copies: bool = True,
    ) -> Timeline:
        """Order ``rows`` per key. Rows equal in ``keys`` and ``order`` are copies and count once.

        Keys must not be null. Pass ``max_rows`` if ``rows`` is costly to compute; see ``measure``.
        """
        rows, max_rows = prepare_with_row_bound(rows, max_rows)
        slicing = HotKeySlicing.find(rows, keys, F.struct(*order), max_rows)
        if slicing:
            # Unlike a window, distinct() folds copies together before they are shuffled.
            rows = slicing.assign(rows.distinct() if slicing.has_mass_copies else rows)
        return cls(rows, list(keys), list(order), slicing, may_hold_copies)

    @property
    def rows(self) -> DataFrame:
        """The distinct rows with all columns added so far."""
        return self._without_copies(self._rows).drop(SLICE, IS_HOT)

    def derive(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """A timeline of distinct ``rows`` computed from this one's, with the same or finer keys.

        It can have hot keys only if this one has, so only then are they looked for.
        """
        if self._slicing:
            return Timeline.of(materialize(rows), keys, order, may_hold_copies=False)
        return replace(
            self, _rows=rows, keys=list(keys), order=list(order), _may_hold_copies=False
        )

    def split(self) -> list[Timeline]:
        """The keys that were left whole and, if there are any, the hot ones, each as a timeline.

        ``derive`` writes down and shuffles again all rows of a timeline that has a hot key. After
        a split it does so for the hot keys alone, and the others stay in their one shuffle.
        """
        if not self._slicing:
            return [self]
        whole = repartition_for_parallelism(
            self._rows.filter(~F.col(IS_HOT)).drop(SLICE, IS_HOT), *self.keys
        )
        hot = repartition_for_parallelism(self._rows.filter(IS_HOT), *self._partition)
        return [replace(self, _rows=whole, _slicing=None), replace(self, _rows=hot)]

    def filter(self, condition: Column) -> Timeline:
        """Later calculations see only the rows that meet ``condition``."""
        return replace(self, _rows=self._rows.filter(condition))

    def join(self, table: DataFrame, how: str = "inner") -> Timeline:
        """Attach a table with at most one row per key, in the same shuffle as the windows."""
        if self._slicing:
            table = self._slicing.replicate(table)
        return replace(self, _rows=self._rows.join(table, self._partition, how))

    def compute(self, **calculations: WindowCalculation) -> Timeline:
        """Add one column per calculation, named by its keyword."""
        ascending = self._window(F.asc)
        descending = self._window(F.desc)
        columns = {
            name: each.within_slice(ascending, descending)
            for name, each in calculations.items()
        }
        counts_rows = any(each.counts_rows for each in calculations.values())
        directions = {each.looks_ahead for each in calculations.values()}
        if counts_rows or len(directions) > 1:
            computed = self._without_copies(self._rows).withColumns(columns)
        else:
            # The copy on the side looked to sees none of the others, so one pass does for both.
            computed = self._without_copies(
                self._rows.withColumns(columns), keep_last=any(directions)
            )
        if self._slicing:
            # Summaries that copies can't affect are aggregated without shuffling the rows.
            source = self._without_copies(self._rows) if counts_rows else self._rows
            computed = self._complete(computed, source, calculations)
        return replace(self, _rows=computed, _may_hold_copies=False)

    @property
    def _partition(self) -> list[str]:
        # Whether a row is hot follows from its key. Naming it lets a filter on it pass the windows.
        return [*self.keys, IS_HOT, SLICE] if self._slicing else self.keys

    def _window(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*map(direction, self.order))

    def _without_copies(self, rows: DataFrame, keep_last: bool = False) -> DataFrame:
        if not self._may_hold_copies:
            return rows
        # Copies are neighbours in the window's order, so dropping them needs no further shuffle.
        position = F.struct(*self.order)
        neighbour = (F.lead if keep_last else F.lag)(position).over(self._window(F.asc))
        flagged = rows.withColumn("_is_copy", position.eqNullSafe(neighbour))
        return flagged.filter(~F.col("_is_copy")).drop("_is_copy")

    def _complete(
        self,
        computed: DataFrame,
        source: DataFrame,
        calculations: dict[str, WindowCalculation],
    ) -> DataFrame:
        """Bring into each slice of a hot key what the key's other slices contribute."""
        position = F.struct(*self.order)
        summaries, carried, completed = [], {}, {}
        for name, each in calculations.items():
            carry = f"_carried_{name}"
            passed = (
                Window.partitionBy(*self.keys)
                .orderBy(F.desc(SLICE) if each.looks_ahead else SLICE)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            summaries.append(each.summary(position).alias(carry))
            counted = _unbounded_frame(passed) if each.spans_key else passed
            carried[carry] = each.across_slices(F.col(carry)).over(counted)
            completed[name] = each.combine(F.col(name), F.col(carry))
        # One row per slice of a hot key: bounded by the number of cuts, not by the data.
        slices = source.filter(IS_HOT).groupBy(*self._partition).agg(*summaries)
        return (
            computed.join(
                F.broadcast(slices.withColumns(carried)), self._partition, "left"
            )
            .withColumns(completed)
            .drop(*carried)
        )


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    within: Sequence[str] = (),
    is_scan: bool = False,
) -> DataFrame:
    """Number a table, or each key ``within`` it, from 1 by ``order``. Ties each get a number.

    The rows are written down first, with a mark that parts ties. Pass ``is_scan`` for a plain scan
    of files and one key column with few values: it is then numbered without that copy if it can be.
    """
    timeline = (
        _build_timeline_with_ties(rows, *within, order=order) if is_scan else None
    )
    if timeline is None:
        tagged = materialize(
            rows.withColumns(
                {"_table": F.lit(0), "_tie": F.monotonically_increasing_id()}
            )
        )
        keys = within or ["_table"]
        timeline = Timeline.of(tagged, keys, [*order, "_tie"], may_hold_copies=False)
    return timeline.compute(**{name: row_number()}).rows.drop("_table", "_tie")


def _build_timeline_with_ties(
    scan: DataFrame, key: str, order: Sequence[str]
) -> Timeline | None:
    """A timeline in which tied rows all stay; None if more of them tie than fit in a slice."""
    values, row_count = find_hot_keys(scan, key)
    # As literals, the large keys let the sample and the slices' summaries skip other row groups.
    is_large = F.col(key).isin(values)
    slicing = HotKeySlicing.find(
        scan.filter(is_large), [key], F.struct(*order), row_count
    )
    if slicing:
        if slicing.has_mass_copies:
            return None
        scan = slicing.assign(scan).withColumn(IS_HOT, F.col(IS_HOT) & is_large)
    return Timeline(scan, [key], list(order), slicing, _may_hold_copies=False)


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each key's last row, whole. Only each input partition's candidate is shuffled."""
    others = [column for column in rows.columns if column not in (*keys, *order)]
    last = F.max(F.struct(*order, *others)).alias("_newest")
    return rows.groupBy(*keys).agg(last).select(*keys, "_newest.*")


def find_streaks(timeline: Timeline, condition: Column, *remembered: str) -> DataFrame:
    """Find the unbroken sequences of rows that meet ``condition``, which is never null.

    Returns each spell's rows and the row that ended it, with ``spell_no`` from 1 per key,
    ``in_spell``, ``starts_spell`` and ``before``: the ``remembered`` columns of the previous row.
    """
    was_in_spell = F.coalesce(F.col("before.in_spell"), F.lit(False))
    return (
        timeline.compute(before=previous_row(condition.alias("in_spell"), *remembered))
        .filter(condition | was_in_spell)
        .compute(spell_no=running_sum((~was_in_spell).cast("int")))
        .rows.withColumns({"in_spell": condition, "starts_spell": ~was_in_spell})
    )
