"""Define, publish and read the reports that the website fetches by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.operators import reports
from nightmiles.operators.readings import DEVICE_KEYS
from nightmiles.session import materialize, short_lived_results
from nightmiles.sources.report_store import ReportStore, ReportVersion
from nightmiles.sources.writers import read_csv


@dataclass(frozen=True)
class Report:
    """A report definition: its fixed name, compute function, schema, and sum and time columns."""

    name: str
    compute: Callable[[DataFrame, date, Sequence[str]], DataFrame]
    schema: str
    sum_column: str
    time_column: str | None = None


TOTAL = Report(
    "total-rotations",
    lambda readings, _as_of, keys: reports.compute_total_rotations(readings, keys),
    "total BIGINT",
    "total",
)
PRIOR = Report(
    "prior-7-day-window",
    reports.prior_rotations,
    "prior_rotations BIGINT",
    "prior_rotations",
)
WEEKLY = Report(
    "7-day-window",
    reports.weekly_report,
    "sum_rotations BIGINT, datetime_hour STRING, cumsum_rotations BIGINT",
    "sum_rotations",
    "datetime_hour",
)
YEARLY = Report(
    "1-year-window", reports.yearly_report, "value BIGINT, day DATE", "value", "day"
)
LIFETIME = Report(
    "lifetime",
    lambda readings, _as_of, keys: reports.nightly_report(readings, keys),
    "value BIGINT, day DATE",
    "value",
    "day",
)
STANDING_REPORTS = (TOTAL, PRIOR, WEEKLY, YEARLY)


@dataclass(frozen=True)
class ReportSet:
    """The CSV reports in one store, grouped by device or, with ``keys=()``, fleet-wide."""

    store: ReportStore
    keys: Sequence[str] = DEVICE_KEYS

    def refresh(
        self,
        readings: DataFrame,
        as_of: date,
        selected_reports: Sequence[Report] = STANDING_REPORTS,
    ) -> None:
        """Recompute reports from one scan, and replace the published ones only if all succeed."""
        with short_lived_results():
            if len(selected_reports) > 1:
                readings = materialize(reports.roll_up_hourly(readings, self.keys))
            results = {
                report.name: self._computed(report, readings, as_of)
                for report in selected_reports
            }
            self.store.publish(results, as_of)

    def read(self, report: Report, version: ReportVersion | None = None) -> DataFrame:
        """Read a report with its schema. ``version`` defaults to the currently published one."""
        schema = ", ".join([*(f"{key} BIGINT" for key in self.keys), report.schema])
        version = version or self.store.current(report.name)
        return read_csv(self.store.spark, version.paths, schema)

    def read_standing(self) -> DataFrame:
        """Union the four standing reports as ``(keys, report, period, rotations, cumsum_rotations)``."""
        return reduce(DataFrame.union, map(self._in_common_columns, STANDING_REPORTS))

    def inventory(self) -> DataFrame:
        """Return the row count and total rotations per store, run date, standing report and key."""
        versions = [
            ("public", report, self.store.current(report.name))
            for report in STANDING_REPORTS
        ]
        for report in STANDING_REPORTS:
            versions += [
                ("private", report, version) for version in self.store.kept(report.name)
            ]
        version_dfs = (
            self.read(report, version).selectExpr(
                f"'{store}' AS store",
                f"DATE '{version.as_of}' AS as_of",
                f"'{report.name}' AS report",
                *self.keys,
                f"{report.sum_column} AS rotations",
            )
            for store, report, version in versions
        )
        grouped = reduce(DataFrame.union, version_dfs).groupBy(
            "store", "as_of", "report", *self.keys
        )
        return grouped.agg(
            F.count("*").alias("n_rows"), F.sum("rotations").alias("rotations")
        )

    def _computed(self, report: Report, readings: DataFrame, as_of: date) -> DataFrame:
        report_df = report.compute(readings, as_of, self.keys)
        return (
            report_df.orderBy(*self.keys, report.time_column)
            if report.time_column
            else report_df
        )

    def _in_common_columns(self, report: Report) -> DataFrame:
        return self.read(report).selectExpr(
            *self.keys,
            f"'{report.name}' AS report",
            (
                f"string({report.time_column}) AS period"
                if report.time_column
                else "'all' AS period"
            ),
            f"{report.sum_column} AS rotations",
            (
                "cumsum_rotations"
                if report is WEEKLY
                else "bigint(NULL) AS cumsum_rotations"
            ),
        )
