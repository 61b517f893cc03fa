"""Test case tables, the variant catalog, releases and enrichment on fake rows and secrets."""

import hashlib
import hmac
import math
import random
from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pytest

from casemill.errors import ConfigError, OutputExistsError
from casemill.operators.recode import (
    ClassRules,
    build_fallback_table,
    build_synonym_table,
)
from casemill.operators.significance import upper_tail, with_q_values
from casemill.plans.case_tables import CaseTables
from casemill.plans.notation import store_catalog
from casemill.plans.release import StudyRelease, pseudonym_keys
from casemill.plans.sheets import REGISTER_ORDER
from casemill.queries import curation
from casemill.queries.inputs import Run
from casemill.sinks.snapshots import Snapshot
from casemill.sources.tables import SCHEMAS
from tests.event_log import measured
from tests.helpers import (
    assert_same_rows,
    case_rows,
    read_csv_rows,
    read_file_tree,
    make_df,
)


def test_migrate_groups_consecutive_rows_idempotently_for_any_block_size(
    spark, tmp_path
):
    columns = (
        "blutbuch_nummer panel_oder_segregation eingang befunddatum gen klassifizierung"
    )
    sheet = [
        (None, "Panel", None, None, " stray "),
        ("A", "Exom/Nephro", "5.3.2023", "2023-04-01", "G1; G2"),
        (" A ", None, "2023-03-01", "2023-05-01", "G1"),
        (None, None, None, "soon", "G1", "Klasse V"),
        (None, None, None, None, "G1", "Pathogenic"),
        *[()] * 6,
        (None, "Panel", "unknown"),
        (" ",),
    ]
    rows = case_rows(columns, sheet) + case_rows(
        columns, [("A", "Panel", "1.1.2020")], 2, 100
    )
    synonyms = build_synonym_table(spark, [(["Klasse V"], "Pathogenic")])
    rules = ClassRules(synonyms, build_fallback_table(spark, []))
    tables = CaseTables(spark, str(tmp_path))
    expected_cases = [
        (100, 2, "A", "Panel", 1, date(2020, 1, 1), None, 1, 0),
        (2, 1, "A", "Exom/Nephro", 2, date(2023, 3, 1), date(2023, 5, 1), 10, 3),
        (12, 1, "A", "Panel", 3, None, None, 1, 0),
    ]
    orphans = [
        (1, 1, None, "Panel", *[None] * 3, 1, 1),
        (13, 1, "", "Panel", *[None] * 3, 1, 0),
    ]
    for order in (REGISTER_ORDER, replace(REGISTER_ORDER, block_bits=(1, 1))):
        migrated_df = tables.migrate(
            make_df(spark, SCHEMAS["case_rows"], rows), rules, order
        )
        assert_same_rows(migrated_df, expected_cases + orphans)
    assert_same_rows(tables.cases.read(), expected_cases)
    findings_df = tables.findings.read().select("case_id", "gen", "klassifizierung")
    assert_same_rows(
        findings_df, [(2, "G1", None), (2, "G2", None), (2, "G1", "Pathogenic")]
    )
    quarantined_df = tables.quarantine.read().select("case_id", "row_id", "gen")
    assert_same_rows(quarantined_df, [(1, 1, " stray "), (13, 13, None)])


def test_catalog_parses_notations_and_flags_invalid_ones_for_review(spark, tmp_path):
    parsed = {
        ("c.7G>A het", "p.Gly003Ser"): ("het", "substitution", 7, 0, 7, 0, "A", True),
        ("c.88+1_90del", "p.Gly31fs"): (None, "del", 88, 1, 90, 0, None, False),
        ("c.5-2dupAC hom", "p.?"): ("hom", "dup", 5, -2, 5, -2, None, None),
        ("c.3_4-1delinsTT", "p.Met" + "1" * 30): (
            None,
            "delins",
            3,
            0,
            4,
            -1,
            "TT",
            False,
        ),
        ("c.3_4insG", None): (None, "ins", 3, 0, 4, 0, "G", None),
    }
    unparsable = [
        "c.3ins",
        "c.-3G>A",
        "c.1234567890del",
        "c.3g>a",
        "c.3del\n",
        "c.٣del",
        "c.3del  het",
    ]
    expected = [("G", *notation, *fields) for notation, fields in parsed.items()]
    expected += [
        ("G", cdna, "p.Met1", "het" if "het" in cdna else None, "unparsed", *[None] * 6)
        for cdna in unparsable
    ]
    df = make_df(
        spark, "gen string, cdna string, protein string", [*expected * 2, ("G", None)]
    )
    review = Snapshot(str(tmp_path), "review", "csv")
    assert_same_rows(store_catalog(df, str(tmp_path / "catalog"), review), expected)
    reasons = dict.fromkeys(unparsable, "unreadable notation")
    reasons |= dict.fromkeys(
        ["c.88+1_90del", "c.3_4-1delinsTT"], "protein change at another codon"
    )
    assert {
        cdna: reason for _, cdna, _, reason in read_csv_rows(review.path)
    } == reasons


def test_release_suppresses_rare_values_and_does_not_leak_secret(spark, tmp_path):
    secret = "made-up sécret " * 5
    columns = "blutbuch_nummer befunddatum gen cdna klassifizierung".split()
    rows = [
        ("A", "2023-05-01", "G", "c.1", "VUS"),
        ("Ä", None, "G", "c.1", "ask Dr. Who"),
    ]
    rows += [("A", "2023-06-01", "G", "c.1", "VUS"), ("A", None, "G", "c.2"), ("B",)]
    rows += [("A", None, "H", "c.1"), ("A", None, "H", "c.3"), ("", None, "H", "c.1")]
    df = make_df(spark, ", ".join(f"{column} string" for column in columns), rows)
    pseudonyms = {
        name: hmac.digest(secret.encode(), name.encode(), "sha256").hex()
        for name in "AÄB"
    }
    expected = [
        (pseudonyms["A"], 2023, "G", "c.1", "VUS", "none"),
        (pseudonyms["Ä"], None, "G", "c.1", "Other", "none"),
        (pseudonyms["A"], None, "G", None, None, "variant"),
        (pseudonyms["A"], None, None, None, None, "gene"),
        (pseudonyms["B"], None, None, None, None, "none"),
    ]

    release = StudyRelease(secret, min_patients=2)
    keys_path = str(tmp_path / "keys")
    snapshot = Snapshot(str(tmp_path / "out"), "release", "csv", datetime(2026, 1, 1))
    with measured(spark, tmp_path):
        assert_same_rows(release.publish(df, snapshot, keys_path), expected)
    assert len(read_csv_rows(snapshot.path)) == len(expected)
    assert_same_rows(
        pseudonym_keys(spark, keys_path).read(), [(b, a) for a, b in pseudonyms.items()]
    )

    # These files include the Spark event log, which records every query plan.
    inner_key = bytes(
        byte ^ 0x36 for byte in hashlib.sha256(secret.encode()).digest()
    ).hex()
    written_bytes = b"".join(read_file_tree(tmp_path).values()).lower()
    assert (
        b"made-up" not in written_bytes + repr(release).encode()
        and inner_key.encode() not in written_bytes
    )
    with pytest.raises(OutputExistsError):
        release.publish(df, snapshot, keys_path)
    with pytest.raises(ConfigError, match="apart"):
        release.publish(df, snapshot, f"{snapshot.folder}/keys")


def test_non_trial_release_requires_secret_env_var(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(curation.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ConfigError, match=curation.SECRET_ENV_VAR):
        curation.pseudonymous_study_release(
            spark, str(tmp_path), Run(folder=str(tmp_path))
        )


def test_upper_tail_matches_exact_hypergeometric_probability():
    rng = random.Random(0)
    for total in [*range(1, 30), 900, 3000] * 3:
        draws, successes = rng.randint(0, total), rng.randint(0, total)
        observed = rng.randint(0, min(draws, successes))
        tail = range(observed, min(draws, successes) + 1)
        outcomes = sum(
            math.comb(successes, k) * math.comb(total - successes, draws - k)
            for k in tail
        )
        expected = pytest.approx(
            outcomes / math.comb(total, draws), rel=1e-10, abs=1e-300
        )
        assert upper_tail(total, draws, successes, observed) == expected
    assert upper_tail(
        4 * 10**9, 2 * 10**9 - 1, 2 * 10**9, 10**9
    ) == pytest.approx(0.5, rel=1e-9)


def test_q_values_match_benjamini_hochberg_across_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr("casemill.operators.significance.RANK_BITS", 3)
    rng = random.Random(1)
    p_values = sorted(round(rng.random() ** 3, 2) for _ in range(200))
    scaled = [p * len(p_values) / rank for rank, p in enumerate(p_values, 1)]
    adjusted_df = with_q_values(
        spark.createDataFrame(pa.table({"p_value": p_values[::-1]}))
    )
    assert_same_rows(
        adjusted_df, [(p, min(scaled[i:])) for i, p in enumerate(p_values)]
    )
