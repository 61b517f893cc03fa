"""Run the long-table export from a JSON config file, so rules can change without code changes.

See ``examples/long_table.json`` for an example of every section and the README for details.
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casemill.errors import ConfigError
from casemill.functions.dates import utc_time
from casemill.operators.columns import HeaderAliases, resolve_columns
from casemill.operators.recode import (
    ClassRules,
    build_fallback_table,
    build_synonym_table,
)
from casemill.plans.export import Export, export_long_table
from casemill.plans.long_table import LongTable
from casemill.plans.rules import CLASS_EVIDENCE_COLUMNS
from casemill.plans.workbook_inputs import (
    as_register,
    choices_in_use,
    read_required_workbooks,
)
from casemill.plans.workbook_runs import WorkbookRuns
from casemill.register import (
    LONG_TABLE_COLUMNS,
    PATIENT_ID,
    ROW_ID,
    SHEET_ID,
    VARIANT_COLUMNS,
)
from casemill.sinks.snapshots import Snapshot
from casemill.sources.tables import read_table
from casemill.storage import Location

log = logging.getLogger(__name__)

# Accepted headers for the patient ID column in allow lists, with the preferred one first.
ALLOW_LIST_HEADERS = (
    "Blutbuch-Nummer",
    "Blutbuch_nummer",
    "Blutbuch-Nr",
    "Blutbuch Nr",
    "BlutbuchNummer",
)

# Configured column names match the register schema case-insensitively, or use one of these aliases.
COLUMN_ALIASES = {"af_nummer_medat": "af_nummer"}

# Supported conditions for fallback rules.
_CONDITION_PATTERN = re.compile(
    f"missing_klassifizierung_and_({'|'.join(CLASS_EVIDENCE_COLUMNS)})_(equals|in)"
)

# Valid keys in the "file_paths" section.
_PATH_KEYS = (
    "input_excel_file",
    "input_table",
    "allow_list",
    "output_directory",
    "output_filename_prefix",
)

_REQUIRED = object()


@dataclass(frozen=True)
class LongTableConfig:
    """Parsed export configuration, with column names normalized to the register schema."""

    sheets: str
    allow_list: str | None
    output_folder: str
    output_prefix: str
    header_choices: HeaderAliases
    output_headers: dict[str, str]
    class_groups: list[tuple[list[str], str]]
    fallback_rules: list[tuple[str, list[str], str]]
    settings: LongTable
    in_order: bool

    def class_rules(self, spark: SparkSession) -> ClassRules:
        return ClassRules(
            build_synonym_table(spark, self.class_groups),
            build_fallback_table(spark, self.fallback_rules),
        )


def load_config(spark: SparkSession, path: str) -> LongTableConfig:
    """Load and validate a UTF-8 JSON config from any file system accessible to Spark."""
    config_file = Location(spark, path)
    if not config_file.exists():
        raise ConfigError(f"No configuration file at {path}")
    try:
        return parse_config(json.loads(config_file.read_bytes().decode("utf-8-sig")))
    except (ValueError, ConfigError) as error:
        raise ConfigError(f"Malformed configuration in {path}: {error}") from error


def parse_config(raw_config: dict) -> LongTableConfig:
    """Validate and parse a config dict. Unsupported fallback rules are logged and skipped."""
    paths = _get_config_value(raw_config, "file_paths", dict)
    options = _get_config_value(raw_config, "data_processing", dict, {})
    mapping = _get_config_value(
        raw_config, "column_mapping", dict, {c: c for c in LONG_TABLE_COLUMNS}
    )
    aliases = _get_config_value(raw_config, "alternative_column_names", dict, {})
    columns = {
        header: _column(_get_config_value(mapping, header, str)) for header in mapping
    }
    class_groups = _get_config_value(
        raw_config, "klassifizierung_mapping", dict
    ).values()
    fallback_rules = map(
        _fallback_rule, _get_config_value(raw_config, "special_variant_rules", list, [])
    )
    variant_columns = _texts(raw_config, "genetic_columns", list(VARIANT_COLUMNS))
    return LongTableConfig(
        sheets=_get_config_value(paths, "input_table", str, None)
        or _get_config_value(paths, "input_excel_file", str),
        allow_list=_parse_allow_list_path(paths),
        output_folder=_get_config_value(paths, "output_directory", str),
        output_prefix=_get_config_value(paths, "output_filename_prefix", str),
        header_choices={c: [h, *_texts(aliases, h, [])] for h, c in columns.items()},
        output_headers={column: mapping[header] for header, column in columns.items()},
        class_groups=[
            (_texts(g, "input_values"), _get_config_value(g, "output_value", str))
            for g in class_groups
        ],
        fallback_rules=[rule for rule in fallback_rules if rule],
        settings=LongTable(
            strip_cells=_get_config_value(options, "clean_whitespace", bool, True),
            fill_patient_numbers=_get_config_value(
                options, "fill_missing_blutbuch_nummer", bool, True
            ),
            placeholders=_get_config_value(
                options, "include_all_blutbuch_nummer", bool, True
            ),
            fill_key_first=_get_config_value(options, "fill_key_first", bool, False),
            variant_columns=tuple(map(_column, variant_columns)),
        ),
        in_order=_get_config_value(options, "keep_row_order", bool, True),
    )


def export_from_config(
    spark: SparkSession,
    path: str,
    output_format: str = "xlsx",
    run_time: datetime | None = None,
) -> Export:
    """Export the long table using the inputs, rules and output directory in a config file.

    For XLSX input, also write a run report with per-workbook metrics next to the export.
    """
    config = load_config(spark, path)
    run_time = utc_time(run_time)
    header_aliases = config.header_choices
    rules = config.class_rules(spark)
    settings = config.settings
    allow_list = (
        None
        if config.allow_list is None
        else _read_allow_list(spark, config.allow_list)
    )
    snapshot = Snapshot(
        config.output_folder, config.output_prefix, output_format, run_time
    )

    def run_export(sheets: DataFrame) -> Export:
        return export_long_table(
            sheets,
            rules,
            allow_list,
            snapshot,
            settings,
            config.output_headers,
            config.in_order,
        )

    if not _is_workbook(config.sheets):
        return run_export(_read_sheet_table(spark, config))
    workbooks = read_required_workbooks(
        spark, config.sheets, header_aliases.get(PATIENT_ID, [])
    )
    result = run_export(
        as_register(workbooks, choices_in_use(workbooks, header_aliases))
    )
    report_snapshot = replace(
        snapshot, prefix=f"{snapshot.prefix}_run_report", format="csv"
    )
    runs = WorkbookRuns.of(workbooks, header_aliases, rules, settings)
    return replace(result, run_report=runs.write_report(allow_list, report_snapshot))


def _is_workbook(path: str) -> bool:
    return path.lower().endswith((".xlsx", ".xlsm"))


def _read_sheet_table(spark: SparkSession, config: LongTableConfig) -> DataFrame:
    header_aliases = {SHEET_ID: [], ROW_ID: [], **config.header_choices}
    df = read_table(spark, config.sheets)
    return resolve_columns(
        df, {name: [*headers, name] for name, headers in header_aliases.items()}
    )


def _read_allow_list(spark: SparkSession, path: str) -> DataFrame:
    if _is_workbook(path):
        workbooks = read_required_workbooks(spark, path, ALLOW_LIST_HEADERS)
        return workbooks.rows({PATIENT_ID: ALLOW_LIST_HEADERS})
    return resolve_columns(
        read_table(spark, path), {PATIENT_ID: [PATIENT_ID, *ALLOW_LIST_HEADERS]}
    )


def _parse_allow_list_path(paths: dict) -> str | None:
    """Return the allow list path. ``None`` must be explicit so a typo cannot export all patients."""
    if unknown_keys := [key for key in paths if key not in _PATH_KEYS]:
        raise ConfigError(
            f"'file_paths' has the unknown keys {unknown_keys}; known are {_PATH_KEYS}"
        )
    if "allow_list" not in paths:
        raise ConfigError(
            "'allow_list' is missing; set it to null to export every patient"
        )
    return (
        None
        if paths["allow_list"] is None
        else _get_config_value(paths, "allow_list", str)
    )


def _column(name: str) -> str:
    return COLUMN_ALIASES.get(name.lower(), name.lower())


def _get_config_value(
    section: Any, key: str, expected_type: type, default: Any = _REQUIRED
) -> Any:
    if not isinstance(section, dict):
        raise ConfigError(f"expected an object with {key!r}, found {section!r}")
    if key not in section:
        if default is _REQUIRED:
            raise ConfigError(f"{key!r} is missing")
        return default
    if not isinstance(section[key], expected_type):
        raise ConfigError(
            f"{key!r} must be of type {expected_type.__name__}, found {section[key]!r}"
        )
    return section[key]


def _texts(section: Any, key: str, default: Any = _REQUIRED) -> list[str]:
    values = _get_config_value(section, key, list, default)
    if not all(isinstance(value, str) for value in values):
        raise ConfigError(f"{key!r} must list texts, found {values!r}")
    return values


def _fallback_rule(rule: Any) -> tuple[str, list[str], str] | None:
    condition_match = _CONDITION_PATTERN.fullmatch(
        _get_config_value(rule, "condition", str)
    )
    if not condition_match:
        log.warning("Ignoring a fallback rule with an unsupported condition: %s", rule)
        return None
    column, operator = condition_match.groups()
    if operator == "in":
        values = _texts(rule, f"{column}_values")
    else:
        values = [_get_config_value(rule, f"{column}_value", str)]
    return column, values, _get_config_value(rule, "output_value", str)
