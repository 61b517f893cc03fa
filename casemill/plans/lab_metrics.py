"""Laboratory performance metrics: diagnostic yield and turnaround time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    try_divide,
    when,
    year,
)

from casemill.functions.dates import parse_date
from casemill.functions.labels import NEGATIVE, POSITIVE
from casemill.operators.ranking import summarize_distribution
from casemill.plans.cohort import Cohort
from casemill.plans.sheets import patient_rows, strip_cells
from casemill.register import PATIENT_ID, REPORT_DATE

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def diagnostic_yield(cohort: Cohort, sheets: DataFrame) -> DataFrame:
    """Return case counts and the positive rate at each ``grain``: site_year, site and all."""
    summary_df = strip_cells(
        cohort.cases(sheets, ["standort", "eingang", "outcome"]), ["eingang"]
    )
    cases_df = summary_df.withColumn("intake_year", year(parse_date(col("eingang"))))
    # A sentinel row with a null ID ensures the rollup emits a grand total for an empty cohort.
    sentinel_df = sheets.sparkSession.range(1).select(
        lit(None).cast("string").alias(PATIENT_ID)
    )
    grain = when(grouping("standort") == 1, "all").when(
        grouping("intake_year") == 1, "site"
    )
    rollup_df = (
        cases_df.unionByName(sentinel_df, allowMissingColumns=True)
        .rollup("standort", "intake_year")
        .agg(
            grain.otherwise("site_year").alias("grain"),
            count(PATIENT_ID).alias("case_count"),
            count_if(col("outcome") == POSITIVE).alias("positive_cases"),
            count_if(col("outcome") == NEGATIVE).alias("negative_cases"),
        )
        .where("case_count > 0 OR grain = 'all'")
        .withColumn("positive_share", try_divide("positive_cases", "case_count"))
    )
    return rollup_df.select("grain", *rollup_df.drop("grain").columns)


def compute_turnaround_times(sheets: DataFrame) -> DataFrame:
    """Return each patient's first ``intake`` date and the ``days`` until their first report.

    ``days`` is null if there is no report or it predates the intake.
    """
    dates_df = patient_rows(sheets, ["eingang", REPORT_DATE]).select(
        PATIENT_ID,
        parse_date(col("eingang")).alias("intake"),
        parse_date(col(REPORT_DATE)).alias("report"),
    )
    days = datediff(F.min("report"), F.min("intake"))
    return (
        dates_df.groupBy(PATIENT_ID)
        .agg(F.min("intake").alias("intake"), when(days >= 0, days).alias("days"))
        .dropna(subset=["intake"])
    )


def turnaround_by_month(sheets: DataFrame) -> DataFrame:
    """Return total and reported patients and exact mean, median and p90 days per intake month."""
    turnaround_df = compute_turnaround_times(sheets).withColumn(
        "intake_month", substring(col("intake").cast("string"), 1, 7)
    )
    stats_df = summarize_distribution(
        turnaround_df, "intake_month", "days", {"median_days": 50, "p90_days": 90}
    )
    return stats_df.withColumnsRenamed(
        {
            "row_count": "patients",
            "value_count": "reported_patients",
            "mean": "mean_days",
        }
    )


def turnaround_quantiles(
    sheets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate turnaround percentiles per intake year, using a mergeable sketch."""
    approx_days = percentile_approx(
        "days", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    days_by_percentile = map_from_arrays(lit(list(percentiles)), approx_days)
    return (
        compute_turnaround_times(sheets)
        .dropna(subset=["days"])
        .groupBy(year("intake").alias("intake_year"))
        .agg(
            count("*").alias("reported_patients"), days_by_percentile.alias("by_level")
        )
        .select("*", explode("by_level").alias("percent_level", "approx_days"))
        .select("intake_year", "percent_level", "reported_patients", "approx_days")
    )
