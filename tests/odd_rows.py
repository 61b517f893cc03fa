"""Synthetic test rows with edge-case cell values, file paths and copy journal entries."""

import random
from datetime import datetime, timedelta

BLANK_VALUES = [
    "",
    " ",
    "\xa0\x1f",
    "nan",
    " nan",
    "NaN",
    " null ",
    "NULL",
    ";",
    " ; ;",
]
PATIENT_IDS = ["T-1", "T-2", " T-1", "t-1", "T-1; T-2", "T-3\n", "T-4", "T-5", "T-6"]
DATES = [
    "2023-03-05 00:00:00",
    "2021-12-31 23:59:59.999999",
    " 2022-01-01",
    "5.3.2019",
    "05.03.2023",
    "31.02.2023",
    "4.5.21",
    "0999-01-01",
    "1582-10-10",
    "2023-03-05 24:00:00",
    "2023-03-05T00:00:00",
    "offen",
]
# The first character sorts last by code point, but would sort first by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\N{ICE CUBE}", "\N{HALFWIDTH BLACK SQUARE}"]
CELL_VALUES_BY_COLUMN = {
    "geburtsjahr": ["1980", "1981", " 1980"],
    "eingang": DATES,
    "geschlecht": ["w", "m", "W", " w"],
    "einsender": [
        "Test Auréval",
        "Tst",
        "Test Aure\N{COMBINING ACUTE ACCENT}val",
        "Tes Aurével",
    ],
    "blutbuch_nummer": PATIENT_IDS,
    "index_nummer": [*PATIENT_IDS, "Index"],
    "af_nummer": ["17", " 17", "18", "19; 20", "\N{ARABIC-INDIC DIGIT ONE}", "21\n1"],
    "panel_oder_segregation": ["Exom/Nephro"] * 4
    + ["Segregation", "Exom/Nephro ", "exom/nephro"],
    "sub_panel": ["t1", "t2", "unbekannt"],
    "klinik": ["x", "y"],
    "befunddatum": DATES,
    "datatransfer": ["X", "x", "X ", "-"],
    "befunder": ["a", "b"],
    "bemerkung": [
        "positiv",
        "neagtiv, positiv",
        "in_process",
        'a "b",\r\n\\c; d',
        *HIGH_CODE_POINT_CHARS,
    ],
    "gen": ["TG1", "TG1; TG2", "TG0", "negativ", "TG3"],
    "cdna": ["c.1A>G", "c.2del", "c.1A>G;;c.2del ;\tc.3dup;", "nan;null"],
    "protein": ["p.?", "p.1;p.2", "p.1;"],
    "klassifizierung": [
        "Klasse V",
        "Klasse III",
        "Klasse V; Klasse IV",
        "Klasse I",
        "VUS",
        "leer",
    ],
    "variant_explains_phenotype": ["yes", "no;"],
}
FOLDER_NAMES = [
    "T-1_x",
    "T-2 y/alt",
    "T-4|z",
    "T-5_",
    "_T-1",
    "T-6_\nx",
    "T-1_Falscher",
    "",
    "T-9",
]
FILE_NAMES = [
    "Befund.pdf",
    "befund 5% [1]; ü.pdf",
    "Befund_Laufzettel.pdf",
    "BEFUND.pdf",
    "Befund.PDF",
]
MALFORMED_PATHS = [
    "/befunde/2001/Befund.pdf",
    "/befunde/2002/T-1/Befund.pdf\n",
    "/x/befunde/2003/T/Befund.pdf",
]


def make_edge_case_rows(
    num_rows: int, sheet_ids: list[int], first_row_id: int, seed: int = 7
) -> list[dict]:
    """Generate sparse rows in interleaved sheets, with varying id gaps and some duplicate data."""
    rng = random.Random(seed)
    rows, row_id, cells = [], first_row_id, {}
    for _ in range(num_rows):
        row_id += rng.choices([1, 40, 2**20, 2**40], [900, 90, 9, 1])[0]
        if rng.random() > 0.05:
            density = rng.choice([0, 0.1, 0.6])
            cells = {
                column: rng.choice(values if rng.random() < 0.85 else BLANK_VALUES)
                for column, values in CELL_VALUES_BY_COLUMN.items()
                if rng.random() < density
            }
        received_at = datetime(2023, 6, 1) + timedelta(days=rng.randrange(900))
        metadata = {
            "row_id": row_id,
            "sheet_id": rng.choice(sheet_ids),
            "received_at": received_at,
        }
        rows.append(metadata | cells)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list]:
    """Generate edge-case rows for all tables except workbooks, with ids no sample table uses."""
    rng = random.Random(3)
    base_time = datetime(2024, 2, 29, 23, 59, 59)
    paths = [
        f"/befunde/{year}/{folder}/{file}"
        for year in ("2000", "2099", "2100", "2022_alt")
        for folder in FOLDER_NAMES
        for file in FILE_NAMES
    ] + MALFORMED_PATHS
    attempts = [
        (
            -n,
            rng.choice(paths[:90]),
            base_time + timedelta(seconds=rng.randint(-1, 1)),
            succeeded,
            "e",
        )
        for n, succeeded in enumerate(rng.choices([True, False, None], k=150), 1)
    ]
    return {
        "case_rows": make_edge_case_rows(
            1500, [-1, -2, -3, -4, -5, -6], first_row_id=-(2**62)
        ),
        "allow_list": list(zip(["T-1 ", "T-1", " ", None, "T-1; T-2", "t-4", "nan"])),
        "report_files": [
            (path, base_time, 5, rng.choice([b"", b"a", b"b", None])) for path in paths
        ],
        "copy_attempts": attempts + attempts[:40],
        "sender_sites": [
            (-1, "Test Auréval", "Nord"),
            (-2, "Test Auréval", "Other place"),
            (-3, "Test Auréval", "Süd"),
            (-4, "Test Auréval", None),
            (-5, "", "leer"),
        ],
        "subpanel_names": [
            (-1, "t1", "A; B"),
            (-2, "t1", "C"),
            (-3, "t2", None),
            (-4, "", ""),
        ],
        "recode_rules": [
            (-1, "sender", "Tst", "Tes Aurével"),
            (-2, "sender", "Tst", "Test Auréval"),
            (-3, "gene", "TG0", ""),
            (-4, "gene", "TG3", "TG0"),
            (-5, "class_long", "leer", ""),
            (-6, "other", "a", "b"),
        ],
        "variant_rules": [
            (-1, "cdna", ["c.2del", None], "VUS"),
            (-2, "gen", ["TG3", ""], "A;B"),
        ],
    }
