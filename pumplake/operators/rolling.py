"""Trailing time-window aggregates in linear time.

Spark's sliding frames recompute every window from scratch, and a range join duplicates each row for every window
that contains it. Both are quadratic in a key's sampling rate. This module splits time into *periods* of the window
length, where a row's *phase* is its offset within its period. A window is then a prefix of one period plus a suffix
of the previous one, and both are running aggregates (van Herk 1992). Each period is a separate window partition.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import periods
from pumplake.functions.columns import finite
from pumplake.operators.reshape import sensor_names
from pumplake.operators.spreading import spread


def trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    window_micros: int,
) -> DataFrame:
    """Compute ``window_rows``, ``<column>_mean`` and ``<column>_max`` for each key and distinct timestamp.

    The window at timestamp ``t`` is ``(t - window_micros, t]``; means and maxima use finite values only. Only the
    raw values are shuffled, once, to the two periods that need them, where they are aggregated per timestamp.
    """
    sums = {"window_rows": "count(*)"}
    maxima = {}
    output_exprs = {}
    for i, column in enumerate(columns):
        sums.update({f"count{i}": f"count(value{i})", f"sum{i}": f"sum(value{i})"})
        maxima[f"max{i}"] = f"max(value{i})"
        output_exprs.update(
            {
                f"{column}_mean": f"try_divide(sum{i}, count{i})",
                f"{column}_max": f"max{i}",
            }
        )

    replicated = spread(
        _with_lagged_copies(
            _with_period_and_phase(df, keys, time_column, columns, window_micros)
        ),
        2 * df.count(),
        "period",
        *keys,
    )
    per_timestamp = _aggregate_by_phase(
        replicated, [*keys, "lagged"], {**sums, **maxima}
    )
    return (
        _with_trailing_totals(per_timestamp, keys, sums, maxima)
        .filter("NOT lagged")
        .selectExpr(
            *keys,
            f"timestamp_micros(period * {window_micros} + phase)",
            "window_rows",
            *output_exprs.values(),
        )
        .toDF(*keys, time_column, "window_rows", *output_exprs)
    )


def stats_before(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    window_micros: int,
) -> DataFrame:
    """Summarize the finite values in the ``window_micros`` before each distinct key and timestamp in ``events``.

    Returns one row per event and column (``sensor``) that has such values, with ``points``, ``mean_value``,
    ``latest_ts`` and ``latest_value``. If several values share the latest timestamp, the maximum is used.
    """
    probes = (
        events.select(
            *keys,
            time_column,
            *_period_and_phase(F.unix_micros(time_column) - 1, window_micros),
        )
        .dropna()
        .distinct()
    )
    sums, maxima, structs = {}, {}, []
    for i in range(len(columns)):
        sums.update({f"count{i}": f"count(value{i})", f"sum{i}": f"sum(value{i})"})
        maxima[f"last{i}"] = (
            f"max(if(value{i} IS NULL, null, struct(period, own_phase, value{i} AS value)))"
        )
        structs.append(
            f"struct({i} AS index, count{i} AS points, sum{i} AS total, last{i} AS last)"
        )

    bucketed = _bucket_by_window_bounds(
        _with_period_and_phase(df, keys, time_column, columns, window_micros),
        probes,
        keys,
    )
    per_bucket = _aggregate_by_phase(bucketed, keys, {**sums, **maxima})
    return (
        _with_trailing_totals(
            _with_lagged_copies(per_bucket).unionByName(
                probes, allowMissingColumns=True
            ),
            keys,
            sums,
            maxima,
        )
        .filter("lagged IS NULL")
        .selectExpr(*keys, time_column, f"inline(array({', '.join(structs)}))")
        .filter("points > 0")
        .withColumn("sensor", F.get(sensor_names(columns), "index"))
        .selectExpr(
            *keys,
            time_column,
            "sensor",
            "points",
            "total / points AS mean_value",
            f"timestamp_micros(last.period * {window_micros} + last.own_phase) AS latest_ts",
            "last.value AS latest_value",
        )
    )


def _period_and_phase(time_micros: Column, window_micros: int) -> list[Column]:
    return [
        periods(time_micros, window_micros).alias("period"),
        F.pmod(time_micros, F.lit(window_micros)).alias("phase"),
    ]


def _with_period_and_phase(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    window_micros: int,
) -> DataFrame:
    values = [
        finite(column).alias(f"value{index}") for index, column in enumerate(columns)
    ]
    return df.filter(F.col(time_column).isNotNull()).select(
        *keys, *_period_and_phase(F.unix_micros(time_column), window_micros), *values
    )


def _phase_window_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY period, {', '.join(keys)} ORDER BY phase"


def _bucket_by_window_bounds(
    df: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the periods needed by the probes' windows, and set each row's phase to the start of its bucket.

    No window starts or ends inside a bucket, so its rows can be pre-aggregated into one.
    """
    bounds = probes.selectExpr(
        *keys,
        "explode(array(period - 1, period)) AS period",
        "phase",
        "phase + 1 AS opens",
    )
    return (
        df.join(
            bounds.select(*keys, "period").distinct(), [*keys, "period"], "left_semi"
        )
        .unionByName(bounds, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"max(coalesce(opens, 0)) OVER ({_phase_window_sql(keys)}, opens ROWS UNBOUNDED PRECEDING) AS stretch",
        )
        .filter("opens IS NULL")
        .withColumns({"own_phase": F.col("phase"), "phase": F.col("stretch")})
    )


def _aggregate_by_phase(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys, "period", "phase").agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )


def _with_lagged_copies(df: DataFrame) -> DataFrame:
    """Emit each row twice: in its own period, and in the next period with ``lagged`` set."""
    replicated = df.selectExpr("*", "explode(array(false, true)) AS lagged")
    return replicated.withColumn("period", F.expr("period + int(lagged)"))


def _with_trailing_totals(
    df: DataFrame, keys: Sequence[str], sums: Iterable[str], maxima: Iterable[str]
) -> DataFrame:
    """Aggregate the named columns over a period's own rows up to each row's phase and its lagged rows after it."""
    prefix_window = f"OVER ({_phase_window_sql(keys)} RANGE UNBOUNDED PRECEDING)"
    suffix_window = f"OVER ({_phase_window_sql(keys)} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def build_window_exprs(function: str, name: str) -> tuple[str, str]:
        return (
            f"{function}(if(NOT lagged, {name}, null)) {prefix_window}",
            f"{function}(if(lagged, {name}, null)) {suffix_window}",
        )

    totals = {
        **{
            name: "coalesce({}, 0) + coalesce({}, 0)".format(
                *build_window_exprs("sum", name)
            )
            for name in sums
        },
        **{
            name: "greatest({}, {})".format(*build_window_exprs("max", name))
            for name in maxima
        },
    }
    return df.withColumns({name: F.expr(total) for name, total in totals.items()})
