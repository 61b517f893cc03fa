"""Test error bounds of approximate queries, prediction accuracy and record linkage."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from casemill.plans.linkage import link_patient_numbers
from casemill.queries import analyses, analyses_sql, audits, audits_sql
from casemill.queries.inputs import Inputs
from casemill.storage import materialize
from tests.helpers import (
    assert_same_rows,
    case_rows,
    read_records,
    run_sql,
    collect_tuples,
    write_tables,
)


def test_approx_distinct_counts_are_within_five_percent(spark, sample_folder):
    _, exact = run_sql(audits_sql.EXACT_REGISTER_PROFILE, sample_folder)
    estimated = collect_tuples(audits.approx_register_profile(spark, sample_folder))
    assert_same_rows([row[:3] for row in estimated], [row[:3] for row in exact])
    for (*_, estimate), (*_, exact_count) in zip(sorted(estimated), sorted(exact)):
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_distinct_count_includes_empty_strings_and_excludes_nulls(spark, tmp_path):
    folder = write_tables(tmp_path, case_rows=case_rows("gen", [("",), ("",)]))
    profile = audits.approx_register_profile(spark, folder).where(
        "column_name IN ('gen', 'cdna')"
    )
    counts = [("gen", 2, 1), ("cdna", 0, 0)]
    assert_same_rows(
        profile, [(c, period, *n) for c, *n in counts for period in ("2023", "all")]
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, sample_folder):
    days_by_year = defaultdict(list)
    for intake_date, days in run_sql(analyses_sql.PATIENT_TURNAROUNDS, sample_folder)[
        1
    ]:
        if days is not None:
            days_by_year[intake_date.year].append(days)
    estimated = collect_tuples(
        analyses.approx_turnaround_quantiles(spark, sample_folder)
    )
    assert_same_rows(
        [row[:2] for row in estimated], list(product(days_by_year, (50, 90, 99)))
    )
    for year, percentile, patient_count, estimate in estimated:
        days = days_by_year[year]
        assert patient_count == len(days) and estimate in days
        assert (
            sum(d <= estimate for d in days)
            >= (percentile / 100 - 0.005) * patient_count - 1
        )
        assert (
            sum(d < estimate for d in days)
            <= (percentile / 100 + 0.005) * patient_count + 1
        )


def held_out(predictions) -> tuple[float, float]:
    """Return the accuracy and the majority-class baseline on labelled holdout rows."""
    rows = collect_tuples(predictions)
    assert all(0 <= score <= 1 for *_, score in rows)
    holdout = [
        (label, predicted)
        for _, label, is_training, predicted, _ in rows
        if label and not is_training
    ]
    assert len(holdout) >= 500
    majority_count = max(Counter(label for label, _ in holdout).values())
    return sum(label == predicted for label, predicted in holdout) / len(
        holdout
    ), majority_count / len(holdout)


def test_class_predictions_beat_majority_baseline(spark, sample_folder):
    accuracy, baseline = held_out(analyses.predict_variant_class(spark, sample_folder))
    assert accuracy >= baseline + 0.3


def test_outcome_predictions_meet_accuracy_threshold(spark, sample_folder):
    keywords = "negativ|neagiv|neagtiv|positiv|Deletion COL4A4"
    free_text_df = spark.read.parquet(f"{sample_folder}/case_rows.parquet").where(
        rf"regexp_replace(bemerkung, '{keywords}', '') RLIKE '\\p{{L}}'"
    )
    predictions = analyses.predict_remark_outcome(spark, sample_folder)
    accuracy, _ = held_out(predictions.join(free_text_df, "row_id", "left_semi"))
    assert accuracy >= 0.75


@pytest.mark.parametrize(
    ("lesson", "suggested_class", "suggested_outcome"),
    [
        ((None, None), (None, None), (None, None)),
        (("VUS", "negativ"), ("VUS", 1.0), ("negativ", 0.0)),
    ],
)
def test_predictions_with_zero_or_one_training_label(
    spark, tmp_path, lesson, suggested_class, suggested_outcome
):
    rows = case_rows(
        "cdna klassifizierung bemerkung", [("c.1del", *lesson), ("c.2A>G", None, "")]
    )
    folder = write_tables(tmp_path, case_rows=rows)
    for job, expected in [
        (analyses.predict_variant_class, suggested_class),
        (analyses.predict_remark_outcome, suggested_outcome),
    ]:
        assert_same_rows(
            job(spark, folder).where("row_id = 2"), [(2, None, False, *expected)]
        )


# Synthetic patients that the tests inject into the sample data.
INJECTED_ROWS = [
    *[("ZZ-4711", "1903", "w", "Praxis Eins", "c.9001del")] * 3,
    (" zz 4711",),
    ("ZZ-7411", "1903", "weibl.", "Praxis Eins", "c.9001del het"),
    ("ZZ-471", "1903", "w", "Praxis Eins"),
    ("ZZ-4712", "1903", "m", "Praxis Zwei", "c.9002del"),
    *[("ZZ-8056", "1904", "m", "Praxis Drei", "c.9003del")] * 3,
    ("ZZ-8065", "1904", "m", "Praxis Drei", "c.9003del"),
    ("ZZ-8065", "1950", "w"),
]
INJECTED_COLUMNS = "blutbuch_nummer geburtsjahr geschlecht einsender cdna"


def test_linkage_matches_typos_but_not_consecutive_ids(spark, sample_folder, tmp_path):
    injected_rows = case_rows(
        INJECTED_COLUMNS, INJECTED_ROWS, sheet_id=-1, first_row_id=-99
    )
    sheets = Inputs(
        spark, write_tables(tmp_path, sample_folder, case_rows=injected_rows)
    ).sheets
    pairs = link_patient_numbers(sheets).collect()

    decisions = {
        (p.blutbuch_nummer, p.matched_nummer): (p.decision, p.person_id) for p in pairs
    }
    assert {
        pair: decisions[pair] for pair in decisions if pair[1] in ("ZZ-4711", "ZZ-8056")
    } == {
        (" zz 4711", "ZZ-4711"): ("same_person", "ZZ-4711"),
        ("ZZ-7411", "ZZ-4711"): ("same_person", "ZZ-4711"),
        ("ZZ-471", "ZZ-4711"): ("same_person", "ZZ-4711"),
        ("ZZ-4712", "ZZ-4711"): ("different", None),
        ("ZZ-8065", "ZZ-8056"): ("misfiled_rows", None),
    }
    off_by_one = [pair.decision for pair in pairs if pair.difference == "off_by_one"]
    assert len(off_by_one) > 50 and off_by_one.count("same_person") <= 0.02 * len(
        off_by_one
    )


def test_linkage_scores_edge_case_ids_without_birth_year(spark, tiny_folder, tmp_path):
    """The synthetic pairs have no birth year but agree on all other fields."""
    long_prefix = "Y" * 32
    typos = {
        "Y12": ("Y21", "swapped"),
        f"{long_prefix}12": (f"{long_prefix}21", "swapped"),
        "ÄZ-4711": ("ÄZ-4781", "wrong_digit"),
        "YY-3056": ("YY-3065; YY-9", "swapped"),
    }
    rows = [
        (patient_id, "w", f"Praxis {'abcd'[n]}", f"c.900{n}del", f"7777{n}")
        for n, (correct_id, (typo, _)) in enumerate(typos.items())
        for patient_id in (correct_id, correct_id, typo)
    ]
    injected_rows = case_rows(
        "blutbuch_nummer geschlecht einsender cdna af_nummer", rows, -1, -99
    )
    sheets = Inputs(
        spark, write_tables(tmp_path, tiny_folder, case_rows=injected_rows)
    ).sheets
    pairs = {
        pair.matched_nummer: pair for pair in link_patient_numbers(sheets).collect()
    }
    for correct_id, (typo, typo_type) in typos.items():
        assert (pairs[correct_id].blutbuch_nummer, pairs[correct_id].difference) == (
            typo.split(";")[0],
            typo_type,
        )
        assert pairs[correct_id].agrees_on == "sex, sender, variant, accession"
        assert pairs[correct_id].decision != "different" or typo_type == "wrong_digit"


def test_linkage_recall_on_transposed_digits(spark, sample_folder, tmp_path):
    """Each synthetic visit has only a mistyped ID and the patient's birth year and sex."""
    complete_records = sorted(
        (patient_id, row["geburtsjahr"], row["geschlecht"])
        for row in read_records(sample_folder, "case_rows")
        if re.fullmatch(
            r"NB[\d-]+(\d)(?!\1)\d", patient_id := row["blutbuch_nummer"] or ""
        )
        and (row["geburtsjahr"] or "").isdigit()
        and row["geschlecht"] in ("w", "m")
    )
    visits = {
        patient_id: (patient_id[:-2] + patient_id[-1] + patient_id[-2], *demographics)
        for patient_id, *demographics in random.Random(1).sample(complete_records, 50)
    }
    injected_rows = case_rows(
        INJECTED_COLUMNS, visits.values(), sheet_id=-1, first_row_id=-99
    )
    folder = write_tables(tmp_path, sample_folder, case_rows=injected_rows)
    linked_pairs = {
        frozenset(row[:2])
        for row in collect_tuples(analyses.link_mistyped_patients(spark, folder))
    }
    recalled_ids = [
        patient_id
        for patient_id, (typo, *_) in visits.items()
        if {patient_id, typo} in linked_pairs
    ]
    assert len(recalled_ids) >= 0.9 * len(visits)


def test_candidate_pairs_are_pruned_before_materializing_without_losing_matches(
    spark, tiny_folder, tmp_path, monkeypatch
):
    """The synthetic patients have consecutive IDs, so each has many candidate matches."""
    rng, materialized = random.Random(2), {}
    numbers = [*range(1200), *rng.sample(range(1200), 20)]
    rows = [
        (
            (
                f"ZZ-{n}",
                str(rng.randrange(1940, 2020)),
                rng.choice("mw"),
                f"c.{n // 2}del",
            )
            if n < 40
            else (
                f"ZZ-{n}",
                str(rng.randrange(1940, 2020)),
                rng.choice(["m", "w", None]),
                None,
            )
        )
        for n in numbers
    ]
    injected_rows = case_rows(
        "blutbuch_nummer geburtsjahr geschlecht cdna", rows, -1, -9999
    )
    folder = write_tables(tmp_path, tiny_folder, case_rows=injected_rows)
    all_pairs = link_patient_numbers(Inputs(spark, folder).sheets).collect()

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr("casemill.plans.linkage.materialize", spy_materialize)
    actual = analyses.link_mistyped_patients(spark, folder).collect()
    expected = [pair for pair in all_pairs if pair.decision != "different"]
    assert sorted(actual, key=str) == sorted(expected, key=str) and len(expected) > 20
    assert materialized["candidate-pairs"].count() < 0.05 * len(all_pairs)
