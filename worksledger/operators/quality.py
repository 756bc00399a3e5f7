"""Declarative data quality checks, and the quality gates a table must pass before publishing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.errors import QualityCheckError, TableValidationError
from worksledger.functions import first_matching_label
from worksledger.functions.numbers import failure_percentage
from worksledger.functions.text import has_text
from worksledger.operators.keys import count_duplicates

STOP, FLAG = "stop", "flag"


@dataclass(frozen=True)
class Check:
    """A named data quality check. ``failed`` and ``total`` are aggregate counts over the checked rows."""

    name: str
    column: str
    failed: Column
    severity: str
    total: Column = field(default_factory=lambda: F.count("*"))


def row_check(
    name: str, column: str, failure_condition: Column | str, severity: str
) -> Check:
    """Build a check that counts rows matching ``failure_condition``, a Column or SQL expression.

    Rows where the condition is null pass.
    """
    return Check(name, column, _count_rows(failure_condition), severity)


def unique_check(key: str) -> Check:
    """Build a check that counts duplicates of ``key``, excluding each first occurrence."""
    return Check("unique", key, count_duplicates(key), STOP)


def row_count_check(name: str, expected_rows: int) -> Check:
    """Build a check that counts extra or missing rows, using ``expected_rows`` as the total."""
    expected = F.lit(expected_rows).cast("bigint")
    return Check(name, "row_count", F.abs(F.count("*") - expected), STOP, expected)


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Run all checks in one scan and return one row per check, or per check and ``by`` group.

    The status is ``PASS`` if there are no failures, otherwise ``FAIL`` for ``STOP`` severity and
    ``WARN`` for any other. Named ``aggregates`` are added to every result row of their group.
    """
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            check.failed.alias("failed_rows"),
            check.total.alias("total_rows"),
            F.lit(check.severity).alias("severity"),
        )
        for check in checks
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = df.groupBy(*by).agg(
        F.array(*result_structs).alias("results"), *agg_exprs
    )
    status = first_matching_label(
        {"PASS": F.col("failed_rows") == 0, "FAIL": F.col("severity") == STOP}, "WARN"
    )
    return aggregated_df.select(*by, *aggregates, F.inline("results")).select(
        *by,
        "check_name",
        "column_name",
        "failed_rows",
        "total_rows",
        failure_percentage("failed_rows", "total_rows").alias("percentage"),
        "severity",
        status.alias("status"),
        *aggregates,
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort check results by severity and check name."""
    return report.orderBy("severity", "check_name")


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``QualityCheckError`` listing any failed checks. Warnings never stop a run."""
    failed_checks = (
        report.filter(F.col("status") == "FAIL")
        .agg(F.collect_set("check_name"))
        .first()[0]
    )
    if failed_checks:
        raise QualityCheckError(f"failed checks: {', '.join(sorted(failed_checks))}")


@dataclass(frozen=True)
class QualityGate:
    """Constraints a table must satisfy before it is published.

    ``key`` must be unique, non-null and, unless ``may_be_blank`` is set, non-blank. No row may match an
    ``invalid`` condition, and the row count must equal ``expected_rows``. Unset constraints are skipped.
    """

    key: str | None = None
    invalid: dict[str, Column | str] = field(default_factory=dict)
    expected_rows: int | None = None
    may_be_blank: bool = False

    def measure(self, df: DataFrame) -> dict[str, int]:
        """Return the total count as ``rows``, plus the violation counts keyed by name."""
        counts = {
            "rows": F.count("*"),
            **{
                name: _count_rows(condition) for name, condition in self.invalid.items()
            },
        }
        if self.key:
            valid_key = (
                F.col(self.key)
                if self.may_be_blank
                else F.when(has_text(self.key), F.col(self.key))
            )
            counts["null_keys" if self.may_be_blank else "blank_keys"] = F.count_if(
                valid_key.isNull()
            )
            counts["surplus_rows"] = F.count(valid_key) - F.count_distinct(valid_key)
        return (
            df.agg(*[count.alias(name) for name, count in counts.items()])
            .first()
            .asDict()
        )

    def enforce(self, df: DataFrame, table_label: str) -> int:
        """Return the row count, or raise ``TableValidationError`` listing all violations."""
        counts = self.measure(df)
        row_count = counts.pop("rows")
        violations = [f"{name} = {count}" for name, count in counts.items() if count]
        if self.expected_rows not in (None, row_count):
            violations.append(
                f"{row_count} rows where {self.expected_rows} are expected"
            )
        if violations:
            raise TableValidationError(f"{table_label}: {'; '.join(violations)}")
        return row_count


def _count_rows(condition: Column | str) -> Column:
    return F.count_if(F.expr(condition) if isinstance(condition, str) else condition)
