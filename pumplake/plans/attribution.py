"""Attribute readings and stoppages to the pump that was installed at the time.

A run covers its well from its start to its end, inclusive. A null end means that the pump is still
installed, and a run with a null start matches nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions import clock
from pumplake.functions.clock import DAY, interval_end_micros
from pumplake.operators.grid import GRID_STEP, compute_series_spans
from pumplake.operators.intervals import trim_overlaps
from pumplake.operators.joins import (
    fits_broadcast,
    interval_join,
    null_safe_join,
    explode_to_fact_days,
)
from pumplake.schema import (
    RUN_END,
    RUN_KEY,
    RUN_START,
    STOP_END,
    STOP_START,
    TIME,
    WELL,
)


@dataclass(frozen=True, eq=False)
class RunPeriods:
    """The time intervals of a runs table, checked once for broadcast size so that all joins use the same strategy.

    Joins add the run's number, its attributes, and its ``_start`` and ``_end`` in microseconds.
    """

    periods: DataFrame
    is_small: bool

    @classmethod
    def of(cls, runs: DataFrame, attributes: Sequence[str] = ()) -> "RunPeriods":
        periods = runs.filter(F.col(RUN_START).isNotNull()).select(
            *RUN_KEY,
            *attributes,
            F.unix_micros(RUN_START).alias("_start"),
            interval_end_micros(RUN_END).alias("_end"),
        )
        return cls(periods, fits_broadcast(periods, [WELL]))

    def only(self, runs: DataFrame) -> "RunPeriods":
        """Filter the periods to those whose run key appears in ``runs``."""
        return RunPeriods(
            null_safe_join(self.periods, runs.select(*RUN_KEY), RUN_KEY, "left_semi"),
            self.is_small,
        )

    def with_spans(self, spans: DataFrame) -> "RunPeriods":
        """Inner-join ``spans`` to the periods, so that its few columns are added to readings without another join."""
        return RunPeriods(null_safe_join(self.periods, spans, RUN_KEY), self.is_small)

    def for_readings(self, readings: DataFrame) -> "RunPeriods":
        """Prepare for repeated joins to ``readings`` by exploding large period tables to well-days only once."""
        if self.is_small:
            return self
        daily_periods = explode_to_fact_days(
            self.periods,
            readings,
            [WELL],
            F.unix_micros(TIME),
            F.col("_start"),
            F.col("_end"),
        )
        return RunPeriods(daily_periods, is_small=False)

    def pair(self, readings: DataFrame, how: str = "inner") -> DataFrame:
        """Join each reading to every run row that covers it."""
        return self._join(readings, self.periods, F.unix_micros(TIME), how)

    def assign(self, readings: DataFrame) -> DataFrame:
        """Join each reading once to every distinct run that covers it, even if the run has multiple rows."""
        intervals = self.periods.withColumnsRenamed(
            {"_start": "start", "_end": "end"}
        ).filter("start <= end")
        disjoint = trim_overlaps(intervals, RUN_KEY, small=self.is_small)
        periods = disjoint.withColumnsRenamed({"start": "_start", "end": "_end"})
        return self._join(readings, periods, F.unix_micros(TIME))

    def spans(self, readings: DataFrame, step: int = GRID_STEP) -> DataFrame:
        """Return each run's first and last matched timestamp and match count, reading only the well and time."""
        return compute_series_spans(
            self.pair(readings.select(WELL, TIME)), RUN_KEY, TIME, step
        )

    def contain(self, stoppages: DataFrame) -> DataFrame:
        """Join each stoppage to every run row that starts no later and ends no earlier than it does."""
        stop_start = F.unix_micros(STOP_START)
        stop_end = interval_end_micros(STOP_END)
        is_contained = (stop_start >= F.col("_start")) & (stop_end <= F.col("_end"))
        if self.is_small:
            return stoppages.join(F.broadcast(self.periods), WELL).filter(is_contained)
        ordered_matches = self._join(
            stoppages.filter(stop_start <= stop_end), self.periods, stop_start
        )
        # An inverted stoppage (end before start) can match a run that ended before it started, so join on both days.
        day_bounds = {
            "_first_day": clock.periods(stop_end, DAY),
            "_last_day": clock.periods(stop_start, DAY),
        }
        inverted_stoppages = stoppages.filter(stop_start > stop_end).withColumns(
            day_bounds
        )
        overlaps_days = (
            f"_start < (_last_day + 1) * {DAY} AND _end >= _first_day * {DAY}"
        )
        candidate_periods = (
            inverted_stoppages.select(WELL, *day_bounds)
            .distinct()
            .join(self.periods, WELL)
            .filter(overlaps_days)
        )
        inverted_matches = inverted_stoppages.join(
            candidate_periods, [WELL, *day_bounds]
        ).drop(*day_bounds)
        return ordered_matches.unionByName(inverted_matches).filter(is_contained)

    def _join(
        self,
        facts: DataFrame,
        periods: DataFrame,
        time_micros: Column,
        how: str = "inner",
    ) -> DataFrame:
        return interval_join(
            facts,
            periods,
            [WELL],
            time_micros,
            F.col("_start"),
            F.col("_end"),
            how=how,
            small=self.is_small,
        )
