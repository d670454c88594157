"""The flight model built from one folder of raw tables.

Steps are built lazily and memoised, so a report asks only for what it needs
and Catalyst prunes the rest (a report that reads three fact columns scans
only the raw columns behind them). Two steps run eagerly, both small:

* one job counts the registries and the code seed (proving the size bound
  under which their lookups are broadcast) and checks the seed for repeated
  codes;
* the airport dimension is written to the shared work folder and read back,
  so its row count (the broadcast bound for the two airport joins) is read
  from storage and the leg scan behind it runs once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.config import DEFAULT_POLICY, PunctualityPolicy
from skyledger.operators import conform, model, quality
from skyledger.operators.joins import MAX_BROADCAST_ROWS, row_counts
from skyledger.sources.store import TableStore
from skyledger.sources.tables import RawTables, spread


class FlightModel:
    """Typed, quality and gold views of the flight data in ``folder``. With
    ``by_month``, fact and wide table come arranged to be stored by month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: PunctualityPolicy = DEFAULT_POLICY,
        stamp: Column | None = None,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
        by_month: bool = False,
    ):
        self.spark = spark
        self.raw = RawTables(spark, folder)
        self.policy = policy
        self.stamp = stamp
        self.max_broadcast_rows = max_broadcast_rows
        self.by_month = by_month

    @cached_property
    def lookup_sizes(self) -> dict[str, tuple[int, int | None]]:
        """Row counts of the registries and the seed, and its distinct (domain, code) pairs."""
        return row_counts(
            {
                "airports": self.raw.airports,
                "national_airlines": self.raw.national_airlines,
                "foreign_airlines": self.raw.foreign_airlines,
                "operation_codes": self.raw.operation_codes,
            },
            keys={"operation_codes": ["domain", "code"]},
        )

    @cached_property
    def registries_small(self) -> bool:
        """Whether every registry-derived lookup is proven small enough to broadcast."""
        return all(rows <= self.max_broadcast_rows for rows, _ in self.lookup_sizes.values())

    def check_code_seed(self) -> None:
        rows, distinct = self.lookup_sizes["operation_codes"]
        if rows != distinct:
            model.check_unique_codes(self.raw.operation_codes)

    @cached_property
    def silver_flights(self) -> DataFrame:
        return conform.silver_flights(spread(self.raw.flight_legs), self.stamp)

    @cached_property
    def silver_airlines(self) -> DataFrame:
        return conform.silver_airlines(self.raw.national_airlines, self.raw.foreign_airlines, self.stamp)

    @cached_property
    def silver_airports(self) -> DataFrame:
        return conform.silver_airports(self.raw.airports, self.stamp)

    @cached_property
    def silver_operation_codes(self) -> DataFrame:
        return conform.silver_operation_codes(self.raw.operation_codes, self.stamp)

    @cached_property
    def flagged_flights(self) -> DataFrame:
        return quality.reference_flags(
            self.silver_flights,
            self.raw.airports,
            self.raw.national_airlines,
            self.raw.foreign_airlines,
            broadcast=self.registries_small,
        )

    @cached_property
    def airline_survivors(self) -> DataFrame:
        return model.airline_survivors(self.silver_airlines)

    @cached_property
    def airport_dimension_lazy(self) -> DataFrame:
        return model.airport_dimension(
            self.silver_flights, self.silver_airports, self.stamp, broadcast=self.registries_small
        )

    @cached_property
    def _written_dimension(self) -> tuple[DataFrame, int]:
        store = TableStore.scratch(self.spark, "model")
        written = store.overwrite(self.airport_dimension_lazy, "airport_dimension")
        return written, store.rows_written["airport_dimension"]

    @property
    def airport_dimension(self) -> DataFrame:
        """The dimension as written to the shared work folder."""
        return self._written_dimension[0]

    @property
    def dimension_small(self) -> bool:
        """Whether the written dimension's row count is within the broadcast bound."""
        return self._written_dimension[1] <= self.max_broadcast_rows

    @cached_property
    def flight_fact(self) -> DataFrame:
        self.check_code_seed()
        return model.flight_fact(
            self.silver_flights,
            self.airline_survivors,
            self.raw.operation_codes,
            self.policy,
            self.stamp,
            check_codes=False,
            broadcast=self.registries_small,
            by_month=self.by_month,
        )

    @cached_property
    def wide(self) -> DataFrame:
        return model.wide_table(self.flight_fact, self.airport_dimension, broadcast=self.dimension_small)

    def report_input(self, airports: bool = False) -> DataFrame:
        """Rows of the wide table for a report. A report that reads no airport
        attribute gets the fact with the wide table's column names instead:
        the wide table has exactly one row per fact row, so the result is the
        same and the dimension build is skipped."""
        if airports:
            return self.wide
        return self.flight_fact.drop("airline_registry").withColumnRenamed("route", "route_icao")
