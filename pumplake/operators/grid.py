"""Regular time grids, with gaps filled by linear interpolation.

A series' grid starts at its first reading and never extends past its last. Interpolation is by row *position*:
each grid point takes one position, or one per row if its timestamp is duplicated.

Only the input rows are shuffled and sorted, once. Window functions find the nearest non-null values on either
side of each row, and missing grid points are generated last, from the preceding row.

A large series is split into slices of at most a day. Each slice gets an *anchor* row at either end that carries
the nearest non-null values outside it, so the same windows give the same result as for the whole series. A gap
too long for one task, such as after a clock jumps ahead, is generated in chunks across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake import settings
from pumplake.functions.clock import DAY, MINUTE
from pumplake.functions.columns import quoted
from pumplake.operators.reshape import aggregate_sensors, repeat_rows
from pumplake.operators.spreading import in_ranges, spread
from pumplake.sources.scratch import materialize

GRID_STEP = 10 * MINUTE

_BUCKETS_PER_STEP = 60


def compute_series_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, step: int = GRID_STEP
) -> DataFrame:
    """Return each series' ``_span_first`` and ``_span_last`` timestamps in microseconds and its ``_span_rows`` count.

    ``_span_near_grid`` is an upper bound on the number of on-grid rows, a small fraction for a high-frequency
    logger. It counts the rows that fall in the same sixtieth of a step as the first row.
    """
    micros = f"unix_micros({quoted(time_col)})"
    buckets = df.groupBy(
        *keys, F.expr(f"pmod({micros}, {step}) * {_BUCKETS_PER_STEP} div {step}")
    ).agg(
        F.expr(f"min({micros}) AS earliest"),
        F.expr(f"max({micros}) AS latest"),
        F.expr("count(*) AS size"),
    )
    return buckets.groupBy(*keys).agg(
        F.expr("min(earliest) AS _span_first"),
        F.expr("max(latest) AS _span_last"),
        F.expr("sum(size) AS _span_rows"),
        F.expr("min_by(size, earliest) AS _span_near_grid"),
    )


def is_on_grid(time_col: str, step: int = GRID_STEP) -> Column:
    """Return whether a row lies exactly on its series' grid. The row must include the span columns."""
    return F.expr(f"(unix_micros({quoted(time_col)}) - _span_first) % {step} = 0")


class Grid:
    """Time grids for the series in ``spans``, a materialized result of ``compute_series_spans`` for the same ``step``.

    ``df`` holds the keys, timestamp, value columns and span columns. Off-grid rows are dropped. Rows with the
    same timestamp are ordered by ``columns``, nulls first. NaN is treated as a value, not a gap.
    """

    def __init__(
        self,
        df: DataFrame,
        spans: DataFrame,
        keys: Sequence[str],
        time_col: str,
        columns: Sequence[str],
        step: int = GRID_STEP,
    ):
        self._keys = list(keys)
        self._time = time_col
        self._columns = list(columns)
        self._step = step
        self._values = [f"_v{index}" for index in range(len(columns))]

        self._most_rows = max_rows = settings.get_slice_rows(df.sparkSession)
        is_large = f"_span_near_grid > {max_rows}"
        slice_width = f"least(ceil((_span_last - _span_first + 1) / _span_near_grid * {max_rows}), {DAY})"
        max_gap_chunks = f"sum((_span_last - _span_first) div {step} div {max_rows})"
        totals = spans.selectExpr(
            f"bool_or({is_large})", max_gap_chunks, "coalesce(sum(_span_near_grid), 0)"
        )
        self._has_slices, self._most_pieces, self._size = totals.first()
        self._partition = [*keys, "_slice"] if self._has_slices else self._keys
        self._rows = df.filter(is_on_grid(time_col, step)).selectExpr(
            *keys,
            f"if({is_large}, (unix_micros({quoted(time_col)}) - _span_first) div {slice_width}, null) AS _slice",
            f"unix_micros({quoted(time_col)}) AS _at",
            "_span_last",
            *[
                f"double({quoted(column)}) AS {value_col}"
                for column, value_col in zip(columns, self._values)
            ],
        )
        if self._has_slices:
            # The anchors also read these rows, so materialize them to avoid joining the readings twice.
            self._rows = materialize(self._rows, "on-grid", compression="zstd")

    def resampled(self) -> DataFrame:
        """Return all on-grid rows, plus a row of nulls for each missing grid point."""
        return self._grid_rows(
            [f"if(_ahead = 0, {value_col}, null)" for value_col in self._values]
        )

    def interpolated(self, clustered: bool = False) -> DataFrame:
        """Return the resampled rows with interior nulls interpolated; leading and trailing nulls are preserved.

        If ``clustered``, rows are range-partitioned by key, so they can be written without another shuffle.
        """
        interpolation_sql = """
            if(_position + _ahead = _left_position{0}, _left{0},
               _left{0} + (_position + _ahead - _left_position{0})
                          * ((_right{0} - _left{0}) / (_right_position{0} - _left_position{0})))"""
        return self._grid_rows(
            [interpolation_sql.format(index) for index in range(len(self._values))],
            clustered,
        )

    def fill_counts(self) -> DataFrame:
        """Return ``total_rows``, ``measured``, ``interpolated`` and ``longest_fill`` per series and column (``sensor``).

        The counts are derived from the distances between non-null values, without generating grid rows.
        """
        fill_length = "if({value} IS NULL, 0, coalesce(_right_position{index} - _position - 1, 0))"
        return aggregate_sensors(
            self._bracketed().withColumnsRenamed(
                dict(zip(self._values, self._columns))
            ),
            self._keys,
            self._columns,
            total_rows="sum(_empty_points + 1)",
            measured="count({value})",
            interpolated=f"sum({fill_length})",
            longest_fill=f"max({fill_length})",
        )

    def _grid_rows(
        self, value_exprs: Sequence[str], clustered: bool = False
    ) -> DataFrame:
        """Emit each input row and the missing points ``_ahead`` of it, computing values with the SQL ``value_exprs``."""
        bracketed = self._bracketed(clustered)
        max_rows = self._most_rows
        grid_df = repeat_rows(
            bracketed, f"least(_empty_points + 1, {max_rows})", "_ahead"
        )
        if self._most_pieces:
            long_gaps = bracketed.filter(f"_empty_points >= {max_rows}")
            chunks = long_gaps.selectExpr(
                "*",
                f"explode(sequence({max_rows}L, _empty_points, {max_rows}L)) AS _skipped",
            )
            # Set the partition count explicitly, or AQE would coalesce these few rows into a single task.
            num_partitions = min(
                self._most_pieces, grid_df.sparkSession.sparkContext.defaultParallelism
            )
            repartitioned = chunks.repartition(
                num_partitions, *self._keys, "_at", "_skipped"
            )
            remaining_df = repeat_rows(
                repartitioned,
                f"least(_empty_points + 1 - _skipped, {max_rows})",
                "_ahead",
            )
            grid_df = grid_df.unionByName(
                remaining_df.withColumn("_ahead", F.expr("_skipped + _ahead")).drop(
                    "_skipped"
                )
            )
        timestamp_sql = f"timestamp_micros(_at + _ahead * {self._step})"
        return grid_df.selectExpr(*self._keys, timestamp_sql, *value_exprs).toDF(
            *self._keys, self._time, *self._columns
        )

    def _window(self, *order_by: str) -> str:
        return (
            f"PARTITION BY {', '.join(self._partition)} ORDER BY {', '.join(order_by)}"
        )

    def _positioned(self, df: DataFrame) -> DataFrame:
        """Add ``_position``: the row's grid index plus its slice's running count of duplicates (``_repeats``)."""
        return (
            df.selectExpr(
                "*", f"row_number() OVER ({self._window('_at', *self._values)}) AS _row"
            )
            .selectExpr(
                "*", f"_row - dense_rank() OVER ({self._window('_at')}) AS _repeats"
            )
            .selectExpr(
                "*",
                f"(_at - pmod(_at, {self._step})) div {self._step} + _repeats AS _position",
            )
        )

    def _bracketed(self, clustered: bool = False) -> DataFrame:
        """Return the input rows with the number of ``_empty_points`` after each and two non-null values per column.

        ``_left<i>`` is the nearest non-null value at or before the row and ``_right<i>`` the nearest after it.
        """
        df = (
            self._rows.unionByName(self._anchors(), allowMissingColumns=True)
            if self._has_slices
            else self._rows
        )
        window = self._window("_at", *self._values)
        running_window = f"{window} ROWS UNBOUNDED PRECEDING"
        window_exprs = [
            f"(coalesce(lead(_at) OVER ({window}) - 1, _span_last) - _at) div {self._step} AS _empty_points"
        ]
        for index, value_col in enumerate(self._values):
            position = (
                f"coalesce(_anchor_positions[{index}], _position)"
                if self._has_slices
                else "_position"
            )
            non_null_position = f"if({value_col} IS NULL, null, {position})"
            window_exprs += [
                f"last({value_col}) IGNORE NULLS OVER ({running_window}) AS _left{index}",
                f"last({non_null_position}) IGNORE NULLS OVER ({running_window}) AS _left_position{index}",
                f"lead({value_col}) IGNORE NULLS OVER ({window}) AS _right{index}",
                f"lead({non_null_position}) IGNORE NULLS OVER ({window}) AS _right_position{index}",
            ]
        repartition_fn = in_ranges if clustered else spread
        bracketed = self._positioned(
            repartition_fn(df, self._size, *self._partition)
        ).selectExpr("*", *window_exprs)
        return (
            bracketed.filter("_anchor_positions IS NULL")
            if self._has_slices
            else bracketed
        )

    def _anchors(self) -> DataFrame:
        """Build two anchor rows per slice, holding the nearest non-null values before and after it.

        An anchor's values come from different rows, so each has its own entry in ``_anchor_positions``. Positions
        are relative to the slice: they exclude ``_shift``, the number of duplicates in earlier slices. The
        per-series window processes only one summary row per slice.
        """
        agg_exprs = ["max(_repeats) AS _repeats"]
        for boundary, agg_fn in {"first": "min", "last": "max"}.items():
            agg_exprs.append(f"{agg_fn}(_at) AS {boundary}_at")
            for value_col in self._values:
                non_null_position = f"if({value_col} IS NULL, null, _position)"
                agg_exprs.append(
                    f"{agg_fn}_by({value_col}, {non_null_position}) AS {boundary}{value_col}"
                )
                agg_exprs.append(
                    f"{agg_fn}({non_null_position}) AS {boundary}_position{value_col}"
                )
        slices = self._positioned(self._rows.filter("_slice IS NOT NULL")).groupBy(
            *self._partition
        )
        over_slices = f"OVER (PARTITION BY {', '.join(self._keys)} ORDER BY _slice)"

        def build_anchor_sql(offset_fn: str, boundary: str) -> str:
            def build_nearest_sql(suffix: str) -> str:
                return f"{offset_fn}({boundary}{suffix}) IGNORE NULLS {over_slices}"

            values = ", ".join(
                f"{build_nearest_sql(name)} AS {name}"
                for name in ["_at", *self._values]
            )
            positions = ", ".join(
                build_nearest_sql(f"_position{value_col} + _shift") + " - _shift"
                for value_col in self._values
            )
            return f"struct({values}, cast(array({positions}) AS array<bigint>) AS _anchor_positions)"

        return (
            slices.agg(*map(F.expr, agg_exprs))
            .selectExpr("*", f"sum(_repeats) {over_slices} - _repeats AS _shift")
            .selectExpr(
                *self._partition,
                f"array({build_anchor_sql('lag', 'last')}, {build_anchor_sql('lead', 'first')}) AS anchors",
            )
            .selectExpr(*self._partition, "inline(anchors)")
            .filter("_at IS NOT NULL")
        )
