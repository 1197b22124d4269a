"""Running totals and as-of lookups that avoid sorting all of a key's rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import DAY, periods


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_micros: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    ties: Sequence[Column | str] = (),
    inclusive: bool = True,
    width: int = DAY,
) -> DataFrame:
    """Add cumulative sums and maxima per key, ordered by ``time_micros`` and then ``ties``.

    If ``inclusive`` is false, the current row is excluded. An empty sum is 0 and an empty maximum is null. The result
    is partitioned by the added columns ``_slice`` and ``_key``, which callers can reuse for per-slice processing.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    totals = {**sums, **maxima}
    agg_functions = {name: F.sum if name in sums else F.max for name in totals}
    df = df.withColumns(
        {"_slice": periods(time_micros, width), "_key": F.struct(*keys)}
    )

    prior_slices_window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        df.groupBy("_slice", "_key")
        .agg(*_build_aggregates(sums, maxima))
        .select(
            "_slice",
            "_key",
            *[
                agg_functions[name](name).over(prior_slices_window).alias(f"_{name}")
                for name in totals
            ],
        )
    )

    running_window = (
        Window.partitionBy("_slice", "_key")
        .orderBy(time_micros, *ties)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    zero = F.lit(0)
    running_totals = {
        **{
            name: F.coalesce(F.sum(value).over(running_window), zero)
            + F.coalesce(f"_{name}", zero)
            for name, value in sums.items()
        },
        **{
            name: F.greatest(F.max(value).over(running_window), f"_{name}")
            for name, value in maxima.items()
        },
    }
    return (
        df.join(prior_totals, ["_slice", "_key"], "left")
        .withColumns(running_totals)
        .drop(*[f"_{name}" for name in totals])
    )


def totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    event_time: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add to each probe row the sums and maxima over its key's events at or before ``probe_time``.

    Times are in microseconds. The inputs are unioned into one timeline, so the cost scales with the sum of their
    sizes rather than the product.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    per_timestamp = (
        events.filter(event_time.isNotNull())
        .groupBy(*keys, event_time.alias("_at"))
        .agg(*_build_aggregates(sums, maxima))
    )
    timeline = probes.withColumns(
        {"_at": probe_time, "_is_probe": F.lit(True)}
    ).unionByName(
        per_timestamp.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    with_totals = with_running_totals(
        timeline,
        keys,
        F.col("_at"),
        sums={name: F.col(name) for name in sums},
        maxima={name: F.col(name) for name in maxima},
        ties=["_is_probe"],
    )
    return with_totals.filter("_is_probe").drop("_at", "_is_probe", "_slice", "_key")


def _build_aggregates(
    sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> list[Column]:
    sum_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
    return [*sum_exprs, *[F.max(value).alias(name) for name, value in maxima.items()]]
