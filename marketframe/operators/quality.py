"""Data checks of the warehouse models.

Each model has not-null checks on named columns and a uniqueness check on
its key. Not-null failures are found in one scan per model that explodes the
names of the NULL columns of each row; uniqueness uses a grouped count whose
partial aggregation keeps even a heavily repeated key cheap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.schemas import KEY_COLUMNS


class DataQualityError(RuntimeError):
    """At least one data check failed."""


@dataclass(frozen=True)
class ModelChecks:
    """The checks declared for one model."""

    model: str
    not_null: list[str]
    unique: list[str] = field(default_factory=lambda: list(KEY_COLUMNS))


# The nine warehouse checks: four not-null and one unique on staging, three
# not-null and one unique on fact.
STAGING_CHECKS = ModelChecks("staging", ["symbol", "date", "close", "volume"])
FACT_CHECKS = ModelChecks("fact", ["symbol", "date", "close"])


def not_null_failures(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """model, column_name, symbol, date for each NULL in a checked column."""
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checks.not_null]),
        lambda x: x.isNotNull(),
    )
    return df.select(
        F.lit(checks.model).alias("model"),
        F.explode(failing).alias("column_name"),
        "symbol",
        "date",
    )


def duplicate_keys(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """model, key columns and n for each key occurring more than once.
    NULL keys group together."""
    return (
        df.groupBy(*checks.unique)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.lit(checks.model).alias("model"), *checks.unique, "n")
    )


def check_report(models: list[tuple[DataFrame, ModelChecks]]) -> DataFrame:
    """One row per check: model, check_name, columns, failures, passed."""
    parts = []
    for df, checks in models:
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in checks.not_null]
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit("not_null").alias("check_name"),
                        F.lit(c).alias("columns"),
                        F.col(c).cast("bigint").alias("failures"),
                    )
                    for c in checks.not_null
                ]
            )
        )
        parts.append(counts.select(F.lit(checks.model).alias("model"), stacked.alias("c")).select("model", "c.*"))
        dup = duplicate_keys(df, checks).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            dup.select(
                F.lit(checks.model).alias("model"),
                F.lit("unique").alias("check_name"),
                F.lit(",".join(checks.unique)).alias("columns"),
                F.col("failures").cast("bigint"),
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def enforce(report_rows: list) -> None:
    """Raise DataQualityError listing the failed checks, if any."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        desc = "; ".join(f"{r['model']}.{r['check_name']}({r['columns']})={r['failures']}" for r in failed)
        raise DataQualityError(f"{len(failed)} data checks failed: {desc}")
