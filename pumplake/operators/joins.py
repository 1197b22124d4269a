"""Skew-resistant joins of a large table to a smaller one.

The smaller side is broadcast if its estimated size allows, which avoids shuffling the large side. Otherwise its
rows are replicated for each day on which their key has facts, and the two sides are joined on key and day.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake import settings
from pumplake.functions.clock import DAY, periods
from pumplake.functions.columns import named, quoted
from pumplake.sources.scratch import materialize

# A broadcast join checks each fact against every row with its key, so above this it is better to also join on day.
BROADCAST_MAX_ROWS_PER_KEY = 512

# Intervals shorter than this are exploded to all their days without checking which days have facts.
SHORT_INTERVAL_DAYS = 32

# Longer intervals are range-joined to the fact days, using the smallest of these widths that yields few buckets.
BUCKET_WIDTHS_DAYS = [2**5, 2**10, 2**15, 2**27]

# A salted join splits its hot keys into buckets, with a target of this many facts per salt.
ROWS_PER_SALT = 500
MAX_SALTED_KEYS = 1000
MAX_SALTS = 2048


def fits_broadcast(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check, in one aggregation, whether ``df`` is within the broadcast limits on size and rows per key."""
    key_stats = df.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"), F.expr(f"sum({_row_bytes_sql(df)}) AS _bytes")
    )
    max_rows, total_bytes = key_stats.selectExpr(
        "coalesce(max(_rows), 0)", "coalesce(sum(_bytes), 0)"
    ).first()
    return (
        max_rows <= BROADCAST_MAX_ROWS_PER_KEY
        and total_bytes <= settings.get_broadcast_bytes(df.sparkSession)
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle hash hint, based on estimated size, to the smaller side of a join.

    ``df`` should have few rows per key. Both hints avoid sorting the other side; a broadcast also avoids shuffling it.
    """
    (total_bytes,) = df.selectExpr(f"coalesce(sum({_row_bytes_sql(df)}), 0)").first()
    return df.hint(
        "broadcast"
        if total_bytes <= settings.get_broadcast_bytes(df.sparkSession)
        else "shuffle_hash"
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner or left-sided join with null-safe key equality, keeping the left side's key columns."""
    return _join(
        left,
        right,
        keys,
        how,
        condition,
        same=lambda left_key, right_key: left_key.eqNullSafe(right_key),
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension table on non-null keys.

    ``spread_by`` is a non-null fact column, such as the day, used to split a skewed key across partitions.
    """
    if fits_broadcast(dimension, keys):
        return _join(facts, F.broadcast(dimension), keys, how)
    replicated = _join(facts.select(*keys, spread_by).distinct(), dimension, keys)
    return _join(facts, replicated, [*keys, spread_by], how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    counts: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left-sided join on non-null keys, salting hot keys to spread them across tasks.

    ``counts`` holds the keys, with matching types, and their ``count`` of facts. Dimension rows for hot keys are
    replicated once per salt, and each fact's salt is a hash of its ``spread_by`` columns. An unsalted key either
    has few facts or accounts for less than 1 / ``MAX_SALTED_KEYS`` of them.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_keys_df = (
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .selectExpr(key_hash_sql, "count")
        .orderBy(F.desc("count"))
    )
    hot_key_counts = dict(hot_keys_df.take(MAX_SALTED_KEYS))
    if not hot_key_counts:
        return _join(facts, dimension, keys, how)
    num_salts = min(max(hot_key_counts.values()) // ROWS_PER_SALT + 1, MAX_SALTS)
    salts_per_key = F.expr(
        f"if({key_hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_counts)}), {num_salts}, 1)"
    )
    salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), salts_per_key))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return _join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    start: Column,
    end: Column,
    *,
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Range-join facts to intervals on non-null keys where ``start <= event_time <= end``, in microseconds.

    Long intervals are replicated only for days that have facts, so open-ended intervals and extreme dates cost
    nothing extra. The two sides must share no column names besides the keys. ``small`` is an optional precomputed
    result of ``fits_broadcast`` for the intervals. Intervals from ``explode_to_fact_days`` are not exploded again.
    """
    in_interval = event_time.between(start, end)
    intervals = intervals.filter(start <= end)
    if small is None:
        small = fits_broadcast(intervals, keys)
    if small:
        return _join(facts, F.broadcast(intervals), keys, how, in_interval)

    if "_day" not in intervals.columns:
        intervals = explode_to_fact_days(intervals, facts, keys, event_time, start, end)
    facts_with_day = facts.withColumn("_day", periods(event_time, DAY))
    return _join(
        facts_with_day, with_join_hint(intervals), [*keys, "_day"], how, in_interval
    ).drop("_day")


def explode_to_fact_days(
    intervals: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    start: Column,
    end: Column,
) -> DataFrame:
    """Explode each interval to one row per ``_day`` on which it may match a fact, and materialize the result."""
    first_day = periods(start, DAY)
    last_day = periods(end, DAY)
    intervals = intervals.filter(start <= end)
    length_days = last_day - first_day
    short_df = intervals.filter(length_days < SHORT_INTERVAL_DAYS).withColumn(
        "_day", F.explode(F.sequence(first_day, last_day))
    )

    def to_bucket(day: Column) -> Column:
        return F.floor(day / F.col("_width"))

    bucket_width = F.coalesce(
        *[
            F.when(length_days < days * SHORT_INTERVAL_DAYS, days)
            for days in BUCKET_WIDTHS_DAYS
        ]
    )
    long_df = intervals.filter(length_days >= SHORT_INTERVAL_DAYS).withColumn(
        "_width", bucket_width
    )
    fact_days = facts.select(*keys, periods(event_time, DAY).alias("_day")).distinct()
    matched_df = _join(
        fact_days.withColumn("_width", F.explode(F.lit(BUCKET_WIDTHS_DAYS))).withColumn(
            "_stretch", to_bucket(F.col("_day"))
        ),
        long_df.withColumn(
            "_stretch", F.explode(F.sequence(to_bucket(first_day), to_bucket(last_day)))
        ),
        [*keys, "_width", "_stretch"],
        condition=F.col("_day").between(first_day, last_day),
    )
    return materialize(
        short_df.unionByName(matched_df.drop("_width", "_stretch")), "interval-days"
    )


def _row_bytes_sql(df: DataFrame) -> str:
    return " + ".join(
        ["8L", *[_value_bytes_sql(quoted(name), dtype) for name, dtype in df.dtypes]]
    )


def _value_bytes_sql(column: str, dtype: str) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if dtype.startswith("array"):
        return f"16 + coalesce(8 * array_size({column}) + octet_length(string({column})), 0)"
    return f"8 + coalesce(octet_length({column}), 0)" if dtype == "string" else "8"


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    same: Callable[[Column, Column], Column] = eq,
) -> DataFrame:
    aliases = {key: f"_right{index}" for index, key in enumerate(keys)}
    predicates = [same(named(key), F.col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, predicates), how
    ).drop(*aliases.values())
