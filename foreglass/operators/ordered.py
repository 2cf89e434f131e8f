"""Skew-resistant ordered window functions for keys of any size.

Each column is computed with a window over a block, then merged with a carry value from the key's other blocks. Carry
values come from one summary row per block, and only split keys are summarised. Any number of columns share one
shuffle, one sort and one summary.

Counts, sums and extrema are summarised with plain aggregates. Filling nulls needs each block's first and last values
for many columns; these are selected by position from the sorted blocks, which avoids sorting wide rows twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from foreglass.functions.columns import quoted
from foreglass.operators.blocks import BLOCK, UNSPLIT_BLOCK_ID, assign_blocks
from foreglass.runtime import materialise

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _Scan:
    """The SQL expressions that define one order-dependent column."""

    local: str
    """Window expression evaluated within a single block."""
    carry: str
    """The block's carry value: a window over the per-block aggregates of its key."""
    merge: str
    """Template that combines ``{local}`` and ``{carry}`` into the result. The carry is null for unsplit keys."""
    helpers: Mapping[str, str] = field(default_factory=dict)
    """Block-local columns read by the carry aggregates, in addition to the row position ``_place``."""
    reads_local: bool = False
    """Whether the carry aggregates read ``{local}``, which replaces the input column of the same name."""


@dataclass(frozen=True)
class OrderedRows:
    """Builder for window columns, in ascending order within each key. Chain ``with_...`` calls, then read ``rows``.

    Each call reads the input DataFrame's columns, not columns added by other calls.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    is_cut: bool
    scans: Mapping[str, _Scan] = field(default_factory=dict)
    wanted_blocks: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Split large keys into blocks. ``df`` is read more than once, so materialise it if it is expensive."""
        blocked_df, has_split_keys = assign_blocks(df, keys, order_by)
        return cls(blocked_df, keys, order_by, has_split_keys)

    def with_index(self, name: str, start: int = 0) -> OrderedRows:
        """Add a consecutive row index within each key, beginning at ``start``."""
        scan = _Scan(
            local=f"row_number() {self._in_block()}",
            carry=f"sum(count(*)) {self._across_blocks(PRECEDING_FRAME)}",
            merge=f"{{local}} + coalesce({{carry}}, 0L) + {start - 1}",
        )
        return self._with({name: scan})

    def with_running_sums(self, **columns: str) -> OrderedRows:
        """For each ``name=column``, add the cumulative sum up to and including the current row."""
        merge = "{local} + coalesce({carry}, 0)"
        return self._with(
            {
                name: self._sum(column, CUMULATIVE_FRAME, PRECEDING_FRAME, merge)
                for name, column in columns.items()
            }
        )

    def with_totals(self, **columns: str) -> OrderedRows:
        """For each ``name=column``, add the sum over all rows with the same key."""
        merge = "coalesce({carry}, {local})"
        return self._with(
            {
                name: self._sum(column, UNBOUNDED_FRAME, UNBOUNDED_FRAME, merge)
                for name, column in columns.items()
            }
        )

    def with_earlier_max(self, name: str, column: str) -> OrderedRows:
        """Add the maximum of ``column`` over the preceding rows, excluding the current row."""
        scan = _Scan(
            local=f"max({quoted(column)}) {self._in_block(PRECEDING_FRAME)}",
            carry=f"max(max({quoted(column)})) {self._across_blocks(PRECEDING_FRAME)}",
            merge="greatest({local}, {carry})",
        )
        return self._with({name: scan})

    def with_next_value(self, name: str, column: str) -> OrderedRows:
        """Add the next non-null value of ``column``, which must be non-decreasing in the sort order."""
        scan = _Scan(
            local=f"lead({quoted(column)}) IGNORE NULLS {self._in_block()}",
            carry=f"lead(min({quoted(column)})) IGNORE NULLS {self._across_blocks()}",
            merge="coalesce({local}, {carry})",
        )
        return self._with({name: scan})

    def with_run_numbers(self, name: str, flag_col: str) -> OrderedRows:
        """Add a zero-based ID for each run of equal values in ``flag_col``, which must not contain nulls."""
        changed = f"coalesce(int({quoted(flag_col)} != lag({quoted(flag_col)}) {self._in_block()}), 0)"
        block_changes = f"sum({quoted(f'_changed_{name}')})"
        boundary_change = f"coalesce(int({_first_in_block(flag_col)} != lag({_last_in_block(flag_col)}) {self._across_blocks()}), 0)"
        scan = _Scan(
            local=f"sum({changed}) {self._in_block(CUMULATIVE_FRAME)}",
            carry=f"sum({block_changes} + {boundary_change}) {self._across_blocks(CUMULATIVE_FRAME)} - {block_changes}",
            merge="{local} + coalesce({carry}, 0)",
            helpers={f"_changed_{name}": changed},
        )
        return self._with({name: scan})

    def with_gaps_filled(
        self, columns: Sequence[str], backfill: bool = True
    ) -> OrderedRows:
        """Forward-fill nulls. If ``backfill`` is set, also fill leading nulls with the first non-null value."""
        carry = f"last({_last_in_block('{local}')}, true) {self._across_blocks(PRECEDING_FRAME)}"
        if backfill:
            carry = f"coalesce({carry}, first({_first_in_block('{local}')}, true) {self._across_blocks(UNBOUNDED_FRAME)})"
        scans = {}
        for column in columns:
            local = f"last({quoted(column)}, true) {self._in_block(CUMULATIVE_FRAME)}"
            if backfill:
                first_value = (
                    f"first({quoted(column)}, true) {self._in_block(UNBOUNDED_FRAME)}"
                )
                local = f"coalesce({local}, if({BLOCK} = {UNSPLIT_BLOCK_ID}, {first_value}, NULL))"
            scans[column] = _Scan(
                local, carry, merge="coalesce({local}, {carry})", reads_local=True
            )
        return self._with(scans)

    def with_block_margins(self, before_col: str, after_col: str) -> OrderedRows:
        """Add the number of rows before and after each row within its block.

        Each block is sorted within a single partition of ``rows``. Both counts are null for unsplit keys.
        """
        position = f"row_number() {self._in_block()}"
        block_size = f"count(*) {self._in_block(UNBOUNDED_FRAME)}"
        margins = {
            before_col: f"{position} - 1",
            after_col: f"{block_size} - {position}",
        }
        local_exprs = {
            name: f"if({BLOCK} = {UNSPLIT_BLOCK_ID}, NULL, {margin})"
            for name, margin in margins.items()
        }
        return self._with(
            {
                name: _Scan(sql, carry="0", merge="{local}")
                for name, sql in local_exprs.items()
            }
        )

    def only_near_percentiles(
        self, weight_col: str, percentiles: Sequence[int]
    ) -> OrderedRows:
        """Prune blocks that contain none of the given percentiles, weighting each row by ``weight_col``."""
        block_weight = f"sum({quoted(weight_col)})"
        cumulative, total = (
            f"sum({block_weight}) {self._across_blocks(frame)}"
            for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
        )
        spans = f"array(named_struct('low', {cumulative} - {block_weight}, 'high', {cumulative}, 'last', {total} - 1))"
        is_in_span = "percent * span.last BETWEEN 100 * span.low AND 100 * span.high"
        block_filter = f"exists({spans}, span -> exists(array({', '.join(map(str, percentiles))}), percent -> {is_in_span}))"
        return replace(self, wanted_blocks=block_filter)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the requested columns. Filling nulls materialises the sorted rows of split keys."""
        if not self.is_cut:
            return self._merged(self._with_local(self.blocked), is_carried=False)
        if self.wanted_blocks:
            flagged_df = _join_block_summaries(
                self.blocked,
                self._summaries(self._with_places(_filter_split_keys(self.blocked))),
            )
            return self._merged(
                self._with_local(
                    flagged_df.filter("_wanted IS NOT FALSE").drop("_wanted")
                )
            )
        if any(scan.reads_local for scan in self.scans.values()):
            unsplit = replace(
                self,
                blocked=self.blocked.filter(col(BLOCK) == UNSPLIT_BLOCK_ID),
                is_cut=False,
            )
            return unsplit.rows.union(
                replace(self, blocked=_filter_split_keys(self.blocked)).stored_rows()
            )
        # Join after the window functions to keep the carry columns out of the shuffle.
        summaries_df = self._summaries(
            self._with_places(_filter_split_keys(self.blocked))
        )
        return self._merged(
            _join_block_summaries(self._with_local(self.blocked), summaries_df)
        )

    def stored_rows(
        self, project: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return ``project(rows)`` for reuse across passes, with each block sorted within a single partition.

        ``project`` must only apply a projection. The input is read, sorted and materialised once, and the block
        summaries are aggregated from the materialised rows.
        """
        if not self.is_cut:
            return materialise(project(self.rows))
        blocks_df = materialise(
            self._with_local(self._with_places(self.blocked)).drop(*self._replaced)
        )
        return project(
            self._merged(
                _join_block_summaries(
                    blocks_df,
                    materialise(self._summaries(_filter_split_keys(blocks_df))),
                )
            )
        )

    @property
    def _replaced(self) -> list[str]:
        """The input columns that are no longer needed once the blocks are sorted."""
        carry_sql = "".join(scan.carry for scan in self.scans.values())
        return [
            name
            for name, scan in self.scans.items()
            if scan.reads_local and quoted(name) not in carry_sql
        ]

    def _with_local(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            _parse_expressions(
                {f"_local{i}": scan.local for i, scan in enumerate(self.scans.values())}
            )
        )

    def _with_places(self, df: DataFrame) -> DataFrame:
        helpers = {
            name: sql
            for scan in self.scans.values()
            for name, sql in scan.helpers.items()
        }
        return df.withColumns(
            _parse_expressions(
                {"_place": f"row_number() {self._in_block()}", **helpers}
            )
        )

    def _summaries(self, indexed_df: DataFrame) -> DataFrame:
        """Return one row per block with the carry values from its key's other blocks."""
        carry_exprs = [
            f"{scan.carry.replace('{local}', f'_local{i}')} AS _carry{i}"
            for i, scan in enumerate(self.scans.values())
        ]
        if self.wanted_blocks:
            carry_exprs.append(f"{self.wanted_blocks} AS _wanted")
        return (
            indexed_df.groupBy(*self.keys, BLOCK)
            .agg(*map(expr, carry_exprs))
            .drop(*self.keys)
        )

    def _merged(self, df: DataFrame, is_carried: bool = True) -> DataFrame:
        select_exprs = {
            name: quoted(name) for name in self.blocked.columns if name != BLOCK
        }
        for i, (name, scan) in enumerate(self.scans.items()):
            merge_expr = scan.merge.format(
                local=f"_local{i}", carry=f"_carry{i}" if is_carried else "NULL"
            )
            select_exprs[name] = f"{merge_expr} AS {quoted(name)}"
        return df.selectExpr(*select_exprs.values())

    def _with(self, scans: Mapping[str, _Scan]) -> OrderedRows:
        return replace(self, scans={**self.scans, **scans})

    def _sum(self, column: str, row_frame: str, block_frame: str, merge: str) -> _Scan:
        local = f"sum(coalesce({quoted(column)}, 0)) {self._in_block(row_frame)}"
        return _Scan(
            local,
            f"sum(sum({quoted(column)})) {self._across_blocks(block_frame)}",
            merge,
        )

    def _in_block(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {_join_quoted_names([*self.keys, BLOCK])} ORDER BY {_join_quoted_names(self.order_by)} {frame})"

    def _across_blocks(self, frame: str = "") -> str:
        partition_clause = (
            f"PARTITION BY {_join_quoted_names(self.keys)}" if self.keys else ""
        )
        return f"OVER ({partition_clause} ORDER BY {BLOCK} {frame})"


def _filter_split_keys(df: DataFrame) -> DataFrame:
    return df.filter(col(BLOCK) != UNSPLIT_BLOCK_ID)


def _join_block_summaries(df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most two rows per split point, and the number of split points is bounded.
    return df.join(broadcast(summaries_df), BLOCK, "left")


def _first_in_block(column: str) -> str:
    return f"min_by({quoted(column)}, if({quoted(column)} IS NULL, NULL, _place))"


def _last_in_block(column: str) -> str:
    return f"max_by({quoted(column)}, if({quoted(column)} IS NULL, NULL, _place))"


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


def _parse_expressions(expressions: Mapping[str, str]) -> dict[str, Column]:
    return {name: expr(sql) for name, sql in expressions.items()}


def add_chronological_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Add a zero-based row index within each key."""
    return OrderedRows.of(df, keys, order_by).with_index(name).rows


def add_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    name: str = "run_no",
) -> DataFrame:
    """Add a zero-based ID for each run of equal ``flag_col`` values within a key."""
    return OrderedRows.of(df, keys, order_by).with_run_numbers(name, flag_col).rows
