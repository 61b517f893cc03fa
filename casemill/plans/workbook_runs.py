"""Run the long-table job independently on each case workbook and report metrics for each run.

All workbooks share one plan, partitioned by path, and are isolated from each other. If a workbook
lacks the columns for a stage, its rows pass through that stage unchanged.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from casemill.functions.paths import flat_name
from casemill.operators import profile
from casemill.operators.columns import HeaderAliases
from casemill.operators.groups import join_salted
from casemill.operators.recode import ClassRules
from casemill.plans.export import NO_ALLOW_LIST
from casemill.plans.long_table import LongTable, get_allowed_patients
from casemill.plans.long_table_audits import (
    AFTER_RECODE,
    RECODE_STAGES,
    stack_recode_stages,
)
from casemill.plans.sheets import WORKBOOK_ORDER
from casemill.plans.workbook_inputs import accept_case_workbooks, workbook_layouts
from casemill.register import CLASSIFICATION, PATIENT_ID, TEST_TYPE
from casemill.sinks.snapshots import Snapshot, write_csv
from casemill.sinks.workbooks import write_named_workbooks
from casemill.sources.workbooks import Workbooks, present_columns
from casemill.storage import materialize, publishing

log = logging.getLogger(__name__)

# Maps the profiling operators' generic measure names to the names used in the run report.
_MEASURE_NAMES = {
    "keys": "patients",
    "keys_with_value": "patients_with_value",
    "keys_with_several": "patients_with_several",
}

# Measures that are null rather than 0 when there are no patients.
_RATIO_MEASURES = ("percent_covered", "mean_rows", "max_rows")

_RUN_KEYS = ["path"]


@dataclass(frozen=True)
class WorkbookRuns:
    """Runs over ``accepted`` workbooks, whose ``found`` metadata lists their long-table columns."""

    accepted: Workbooks
    headers: HeaderAliases
    rules: ClassRules
    settings: LongTable

    @classmethod
    def of(
        cls,
        cases: Workbooks,
        header_aliases: HeaderAliases,
        rules: ClassRules,
        settings: LongTable = LongTable(),
    ) -> WorkbookRuns:
        """Create runs for the valid workbooks, and report the rejected ones with their reasons."""
        settings = replace(settings, order=WORKBOOK_ORDER, per_sheet=True)
        headers = {
            column: header_aliases.get(column, []) for column in settings.columns
        }
        accepted = accept_case_workbooks(cases, header_aliases)
        return cls(
            accepted.with_facts({"found": present_columns(headers)}),
            headers,
            rules,
            settings,
        )

    def long_tables(self, allow_list: DataFrame | None = None) -> DataFrame:
        """Return every workbook's long table, with ``path``, ``found`` and ``place`` columns."""
        classified = self._classed(
            self.settings.select_exome(self._cleaned()), allow_list
        )
        return self.settings.distinct(
            self.settings.expand(classified), ("found",), with_place=True
        )

    def export(self, allow_list: DataFrame | None, snapshot: Snapshot) -> DataFrame:
        """Write each long table as XLSX, with only its workbook's columns, and return them all.

        The snapshot's ``manifest`` maps each output ``file`` to its source workbook.
        """
        spark = self.accepted.pages.sparkSession
        columns = self.settings.columns
        snapshot.check_free(spark)
        if allow_list is None:
            log.warning(NO_ALLOW_LIST)
        tables = materialize(self.long_tables(allow_list), "long-tables")

        values_by_name = map_from_arrays(lit(columns), array(*columns))
        cells = transform("found", lambda column: col("_by_name")[column])
        with_cells = tables.withColumn("_by_name", values_by_name).withColumn(
            "cells", cells
        )
        sources = self.accepted.facts().select("path", "found")
        file_name = concat(
            flat_name(col("path")), lit(f".{snapshot.prefix}.{snapshot.stamp}")
        )
        output_rows = with_cells.unionByName(
            sources, allowMissingColumns=True
        ).withColumns({"name": file_name, "headers": col("found")})
        with publishing(spark, snapshot.path, snapshot.overwrite) as staging:
            written_files = write_named_workbooks(output_rows, staging, order="place")
            manifest = sources.withColumn("name", file_name).join(written_files, "name")
            write_csv(
                manifest.select("path", "file", "data_rows"), f"{staging}/manifest"
            )
        log.info("Wrote %s", snapshot.path)
        return tables.drop("found", "place")

    def write_report(
        self, allow_list: DataFrame | None, snapshot: Snapshot
    ) -> DataFrame:
        """Write the metrics and each workbook's size and headers as CSV, and return the metrics."""
        metrics = materialize(self.figures(allow_list), "run-report")
        layouts = workbook_layouts(self.accepted, self.headers)
        with publishing(
            metrics.sparkSession, snapshot.path, snapshot.overwrite
        ) as staging:
            write_csv(
                metrics.orderBy(*metrics.columns), posixpath.join(staging, "figures")
            )
            write_csv(layouts, posixpath.join(staging, "workbooks"))
        log.info("Wrote the run report to %s", snapshot.path)
        return metrics

    def figures(self, allow_list: DataFrame | None) -> DataFrame:
        """Compute the metrics of five audits for each workbook's run, one ``measure`` per row."""
        settings = self.settings
        fields = self.settings.patient_fields
        patient_columns = [PATIENT_ID, *fields]
        flagged = profile.with_null_flags(
            self._cleaned(), [TEST_TYPE, *patient_columns]
        )
        with_test_type = materialize(
            settings.select_exome(flagged, keep_others=True), "typed"
        )
        exome = with_test_type.where(col(TEST_TYPE) == settings.test_type)
        classified = materialize(self._classed(exome), "classed")
        stacked = materialize(
            stack_recode_stages(classified, [*_RUN_KEYS, *settings.columns]), "staged"
        )
        stages = {
            "input": with_test_type,
            "exome": exome,
            "variant_or_placeholder": classified,
        }
        stages |= self._last_stages(
            stacked.where(col("stage") == AFTER_RECODE), allow_list
        )

        fill_counts = profile.count_filled_nulls(
            with_test_type, [TEST_TYPE], _RUN_KEYS
        ).union(
            profile.count_filled_nulls(
                settings.complete_patients(exome), patient_columns, _RUN_KEYS
            )
        )
        stage_counts = profile.stage_counts(stages, PATIENT_ID, _RUN_KEYS).drop(
            "stage_no"
        )
        coverage = profile.key_coverage(exome, PATIENT_ID, fields, _RUN_KEYS)
        column_stats = profile.profile_columns(
            stacked, settings.columns, [*_RUN_KEYS, "stage"]
        )
        multiplicity = profile.key_multiplicity(
            stacked, PATIENT_ID, "stage", RECODE_STAGES, _RUN_KEYS
        )
        sections = [
            self._section("long_table_stage_counts", stage_counts, stages=list(stages)),
            self._section(
                "fill_audit", fill_counts, columns=[TEST_TYPE, *patient_columns]
            ),
            self._section("patient_field_coverage", coverage, columns=fields),
            self._section(
                "long_table_column_profile",
                column_stats,
                RECODE_STAGES,
                settings.columns,
            ),
            self._section("patient_multiplicity", multiplicity, stages=RECODE_STAGES),
        ]
        return reduce(DataFrame.union, sections)

    def _cleaned(self) -> DataFrame:
        sheets = self.accepted.rows(self.headers, facts=["found"])
        test_type = when(_has_column(TEST_TYPE), col(TEST_TYPE)).otherwise(
            self.settings.test_type
        )
        return self.settings.clean(sheets, keep=("found",)).withColumn(
            TEST_TYPE, test_type
        )

    def _classed(
        self, exome: DataFrame, allow_list: DataFrame | None = None
    ) -> DataFrame:
        has_variant_columns = arrays_overlap(
            "found", lit(list(self.settings.variant_columns))
        )
        filtered = self.settings.keep_variants(exome, allow_list, ~has_variant_columns)
        return self.settings.standardize(filtered, self.rules).withColumns(
            {
                column: when(_has_column(column), col(column))
                for column in (TEST_TYPE, CLASSIFICATION)
            }
        )

    def _last_stages(
        self, recoded: DataFrame, allow_list: DataFrame | None
    ) -> dict[str, DataFrame]:
        allowed = recoded
        if allow_list is not None:
            matched = join_salted(
                recoded, get_allowed_patients(allow_list), PATIENT_ID, spread_by="path"
            )
            allowed = materialize(matched, "allowed")
        expanded = self.settings.expand(allowed)
        return {
            "recoded_distinct": recoded,
            "allowed": allowed,
            "expanded": expanded,
            "final": self.settings.distinct(expanded),
        }

    def _section(
        self,
        name: str,
        metrics: DataFrame,
        stages: Sequence[str] = ("",),
        columns: Sequence[str] = ("",),
    ) -> DataFrame:
        """Unpivot an audit's metrics for every stage and present column, including empty runs."""
        dimensions = ["stage", "column_name"]
        combinations = [struct(*map(lit, pair)) for pair in product(stages, columns)]
        grid = self.accepted.facts().select(
            "path", "found", inline(array(*combinations))
        )
        grid = grid.toDF("path", "found", *dimensions)
        grid = grid.where((col("column_name") == "") | _has_column(col("column_name")))

        metrics = metrics.withColumnsRenamed(_MEASURE_NAMES)
        join_keys = [column for column in grid.columns if column in metrics.columns]
        measures = [
            col(c).cast("double").alias(c)
            for c in metrics.columns
            if c not in join_keys
        ]
        measure = col("measure")
        is_first_stage_delta = (measure == "row_change") & (col("stage") == stages[0])
        default_value = when(
            ~measure.isin(*_RATIO_MEASURES) & ~is_first_stage_delta, 0.0
        )
        return (
            grid.join(metrics, join_keys, "left")
            .unpivot(
                ["path", lit(name).alias("section"), *dimensions],
                measures,
                "measure",
                "figure",
            )
            .withColumn("figure", coalesce("figure", default_value))
        )


def _has_column(column: Column | str) -> Column:
    return array_contains("found", column)
