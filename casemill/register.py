"""Column names and categorical values of the case register."""

SHEET_ID = "sheet_id"
ROW_ID = "row_id"
PATIENT_ID = "blutbuch_nummer"
TEST_TYPE = "panel_oder_segregation"
CLASSIFICATION = "klassifizierung"
REPORT_DATE = "befunddatum"

VARIANT_COLUMNS = ("gen", "cdna", "protein", CLASSIFICATION)

# Patient-level columns, populated once per patient on any of that patient's rows.
PATIENT_FIELDS = ("af_nummer", "bemerkung", "variant_explains_phenotype", REPORT_DATE)

LONG_TABLE_COLUMNS = (
    PATIENT_ID,
    "af_nummer",
    TEST_TYPE,
    "bemerkung",
    "variant_explains_phenotype",
    REPORT_DATE,
    *VARIANT_COLUMNS,
)

COHORT_COLUMNS = (
    "geburtsjahr",
    "eingang",
    "geschlecht",
    "einsender",
    PATIENT_ID,
    "index_nummer",
    "af_nummer",
    TEST_TYPE,
    "sub_panel",
    "klinik",
    REPORT_DATE,
    "datatransfer",
    "befunder",
    "bemerkung",
    *VARIANT_COLUMNS,
)

TEXT_COLUMNS = (*COHORT_COLUMNS, "variant_explains_phenotype")

# Test types: exome sequencing, and testing a relative for an index patient's variants.
EXOME = "Exom/Nephro"
SEGREGATION = "Segregation"

# Standard variant classes in ascending order of severity.
STANDARD_CLASSES = ("Risk factor", "VUS", "Likely pathogenic", "Pathogenic")
