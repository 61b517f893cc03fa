"""Audits that reconcile the report file share with the cohort and the transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    when,
)

from casemill.functions.dates import parse_date
from casemill.functions.labels import CHECK_MARKS
from casemill.functions.paths import strip_root, file_name
from casemill.functions.text import strip_text
from casemill.operators.fill import forward_fill
from casemill.operators.groups import join_salted
from casemill.operators.joins import bloom_prefilter
from casemill.operators.profile import total
from casemill.plans.cohort import SELECTION_COLUMNS
from casemill.plans.transfer import Transfer
from casemill.register import PATIENT_ID
from casemill.storage import materialize


def count_reports_by_year(
    transfer: Transfer, sheets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count PDFs, valid reports and reports selected for transfer per year folder."""
    share = transfer.share
    year = share.year().alias("report_year")
    files_df = listing.select(
        year, share.is_pdf().alias("pdf"), share.is_report().alias("report")
    )
    selected_df = transfer.manifest(sheets, listing).select(year, "size_bytes")
    return (
        files_df.dropna(subset=["report_year"])
        .unionByName(selected_df, allowMissingColumns=True)
        .groupBy("report_year")
        .agg(
            count_if("pdf").alias("pdf_files"),
            count_if("report").alias("catalogued_files"),
            count("size_bytes").alias("selected_files"),
            total("size_bytes").alias("selected_bytes"),
        )
    )


def reconcile_reports(
    transfer: Transfer, sheets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the report count and ``status`` for each patient ID in the cohort or the catalog.

    The status is ``matched`` if the ID is in both and ``report_missing`` if only in the cohort.
    Catalog-only IDs are ``outside_cohort`` if they appear in the sheets, else ``unknown_patient``.
    """
    catalog_df = transfer.reports(listing).withColumn("seen_in", lit("share"))
    registered_df = (
        transfer.cohort.patients(sheets)
        .select(PATIENT_ID, lit("cohort").alias("seen_in"))
        .union(sheets.dropna(subset=[PATIENT_ID]).select(PATIENT_ID, lit("sheets")))
    )
    report_count = count_if(col("seen_in") == "share")
    in_cohort, in_sheets = (
        bool_or(col("seen_in") == source) for source in ("cohort", "sheets")
    )
    status = (
        when(in_cohort & (report_count > 0), "matched")
        .when(in_cohort, "report_missing")
        .when(in_sheets & (report_count > 0), "outside_cohort")
        .when(report_count > 0, "unknown_patient")
    )
    return (
        catalog_df.unionByName(registered_df, allowMissingColumns=True)
        .groupBy(PATIENT_ID)
        .agg(
            report_count.alias("reports"),
            F.max("modified_at").alias("latest_report_at"),
            status.alias("status"),
        )
        .dropna(subset=["status"])
    )


def find_name_collisions(
    transfer: Transfer, sheets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find duplicate file names in the transfer manifest, which would collide in a flat folder.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests_df = listing.where(transfer.share.is_report()).select(
        "path", sha2("file_content", 256).alias("digest")
    )
    return (
        transfer.manifest(sheets, listing)
        .join(digests_df, "path")
        .groupBy(file_name("path").alias("file_name"))
        .agg(
            count("*").alias("file_count"),
            count_distinct(PATIENT_ID).alias("patients"),
            count_distinct("digest").alias("distinct_contents"),
        )
        .where(col("file_count") > 1)
    )


def find_unmarked_transfers(
    transfer: Transfer, sheets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find patients in the transfer manifest with no ``datatransfer`` flag on any of their own rows.

    The transfer ignores this flag, and the summary may show a value filled in from another
    patient, so review this list before files leave the laboratory.
    """
    order = transfer.cohort.order
    flags_df = sheets.select(order.sheet, order.position, PATIENT_ID, "datatransfer")
    flagged_df = forward_fill(flags_df, [PATIENT_ID], order).where(
        col("datatransfer").isin(*CHECK_MARKS)
    )
    return (
        transfer.manifest(sheets, listing)
        .groupBy(PATIENT_ID)
        .agg(count("*").alias("due_reports"), F.sum("size_bytes").alias("due_bytes"))
        .join(flagged_df.select(PATIENT_ID).distinct(), PATIENT_ID, "left_anti")
    )


def find_cutoff_mismatches(
    transfer: Transfer, sheets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find cohort patients for whom string and date comparisons against the cutoff disagree.

    Each is labeled ``wrongly_selected`` or ``wrongly_left_out``, with a count of affected ``reports``.
    """
    cohort = transfer.cohort
    qualifying_df = cohort.qualifying_rows(cohort.fill(sheets, SELECTION_COLUMNS))
    passes_as_string = (col("latest_eingang") >= transfer.cutoff).eqNullSafe(True)
    passes_as_date = (
        col("latest_intake") >= lit(transfer.cutoff).cast("date")
    ).eqNullSafe(True)
    report_counts_df = (
        transfer.reports(listing).groupBy(PATIENT_ID).agg(count("*").alias("reports"))
    )
    return (
        qualifying_df.withColumn("_stripped", strip_text("eingang"))
        .groupBy(PATIENT_ID)
        .agg(
            F.max("eingang").alias("latest_eingang"),
            F.max(parse_date(col("_stripped"))).alias("latest_intake"),
        )
        .where(passes_as_string != passes_as_date)
        .withColumn(
            "verdict",
            when(passes_as_string, "wrongly_selected").otherwise("wrongly_left_out"),
        )
        .join(report_counts_df, PATIENT_ID, "left")
        .fillna({"reports": 0})
    )


def verify_study_folder(
    transfer: Transfer, sheets: DataFrame, listing: DataFrame, study_files: DataFrame
) -> DataFrame:
    """Return a ``status`` for every ``path`` expected or found in the study folder.

    ``listing`` provides each source's ``file_content``, and ``study_files`` each copy's
    ``size_bytes`` and ``sha256``. An expected file is ``missing``, ``changed``, ``unverified`` if
    either side is unreadable, or ``ok``. An unexpected file is ``stray`` if it is not a report,
    ``not_on_share`` if its patient passes the cohort cutoff, and ``outside_cohort`` otherwise.
    Only digests are shuffled, never file contents.
    """
    share = transfer.share
    recent_patients_df = materialize(
        transfer.cohort.patients(sheets, transfer.cutoff), "recent-patients"
    )
    content = col("file_content")
    sources_df = bloom_prefilter(
        share.catalog(listing), recent_patients_df, PATIENT_ID
    ).select(
        "path",
        struct(octet_length(content).alias("size"), sha2(content, 256).alias("digest")),
    )
    copies_df = study_files.select(
        concat(lit(f"{share.root.rstrip('/')}/"), "path"),
        struct(col("size_bytes").alias("size"), lower("sha256").alias("digest")),
    )
    files_df = sources_df.toDF("path", "source").join(
        copies_df.toDF("path", "copy"), "path", "full"
    )
    files_df = materialize(
        files_df.withColumn(PATIENT_ID, share.patient()), "study-files"
    )

    source = col("source")
    copy = col("copy")
    is_recent = isnotnull("latest_eingang")
    is_expected = is_recent & isnotnull(source)
    copy_status = (
        when(isnull(copy), "missing")
        .when(isnull(source.digest), "unverified")
        .when((copy.size != source.size) | (copy.digest != source.digest), "changed")
        .when(isnull(copy.digest), "unverified")
        .otherwise("ok")
    )
    status = (
        when(is_expected, copy_status)
        .when(isnull(PATIENT_ID), "stray")
        .when(is_recent, "not_on_share")
        .otherwise("outside_cohort")
    )
    return (
        join_salted(files_df, recent_patients_df, PATIENT_ID, "path", "left")
        .where(is_expected | isnotnull(copy))
        .select(strip_root(col("path"), share.root), PATIENT_ID, status)
        .toDF("path", PATIENT_ID, "status")
    )
