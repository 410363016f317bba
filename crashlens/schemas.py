"""Table descriptions of the four crash extracts and the literal value sets the analyses use.

The extracts carry upper-case column names. ``CRASH_ID`` links them; there is no crash table
and no declared key. Every analysis reads columns by name, so these descriptions are the
single place that says which columns a table must have and what type each one gets.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
LOCAL_TIME = T.TimestampNTZType()

# Column name -> type, in the order of the extract description.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "crash_unit": [
        ("CRASH_ID", LONG),
        ("UNIT_NBR", LONG),
        ("UNIT_DESC_ID", STRING),
        ("VEH_PARKED_FL", STRING),
        ("VEH_LIC_STATE_ID", STRING),
        ("VIN", STRING),
        ("VEH_MOD_YEAR", INT),
        ("VEH_COLOR_ID", STRING),
        ("VEH_MAKE_ID", STRING),
        ("VEH_MOD_ID", STRING),
        ("VEH_BODY_STYL_ID", STRING),
        ("FIN_RESP_TYPE_ID", STRING),
        ("VEH_DMAG_SCL_1_ID", STRING),
        ("VEH_DMAG_SCL_2_ID", STRING),
        ("CONTRIB_FACTR_1_ID", STRING),
        ("TOT_INJRY_CNT", INT),
        ("DEATH_CNT", INT),
    ],
    "crash_person": [
        ("CRASH_ID", LONG),
        ("UNIT_NBR", LONG),
        ("PRSN_NBR", LONG),
        ("PRSN_TYPE_ID", STRING),
        ("PRSN_INJRY_SEV_ID", STRING),
        ("PRSN_AGE", INT),
        ("PRSN_ETHNICITY_ID", STRING),
        ("PRSN_GNDR_ID", STRING),
        ("PRSN_HELMET_ID", STRING),
        ("PRSN_ALC_RSLT_ID", STRING),
        ("PRSN_DEATH_TIME", STRING),
        ("TOT_INJRY_CNT", INT),
        ("DEATH_CNT", INT),
        ("DRVR_LIC_TYPE_ID", STRING),
        ("DRVR_LIC_STATE_ID", STRING),
        ("DRVR_ZIP", STRING),
    ],
    "crash_charge": [
        ("CRASH_ID", LONG),
        ("UNIT_NBR", LONG),
        ("PRSN_NBR", LONG),
        ("CHARGE", STRING),
        ("CITATION_NBR", STRING),
    ],
    "crash_damage": [
        ("CRASH_ID", LONG),
        ("DAMAGED_PROPERTY", STRING),
    ],
}

#: The four extracts of every delivery.
TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)

# Beside the extracts: when each crash happened, and every version of the person reports.
TABLE_COLUMNS["crash_event"] = [("CRASH_ID", LONG), ("CRASH_DATE", LOCAL_TIME)]
TABLE_COLUMNS["crash_person_report"] = [
    ("REPORT_ID", LONG),
    *TABLE_COLUMNS["crash_person"][:3],
    ("REPORT_DATE", LOCAL_TIME),
    *TABLE_COLUMNS["crash_person"][3:],
]

# Key columns of each table: a unit is (crash, unit number), a person adds the person number.
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def table_schema(table: str) -> T.StructType:
    """The typed schema of one extract, every column nullable."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in TABLE_COLUMNS[table]])


def string_columns(table: str) -> list[str]:
    """Names of the text columns of one extract, in description order."""
    return [name for name, dtype in TABLE_COLUMNS[table] if isinstance(dtype, T.StringType)]


# Body styles counted as cars by the alcohol / ZIP analysis.
CAR_BODY_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "POLICE CAR/TRUCK")

# Body styles counted as two-wheelers.
TWO_WHEELER_BODY_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Financial-responsibility types that mean the vehicle is insured.
INSURANCE_TYPES = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY", "INSURANCE BINDER")

# Placeholder spellings the analyses leave out, per column family.
STATE_PLACEHOLDERS = ("NA", "Unknown")
BODY_STYLE_PLACEHOLDERS = ("NA", "UNKNOWN")
MAKE_PLACEHOLDERS = ("NA", "UNKNOWN")
ETHNICITY_PLACEHOLDERS = ("NA", "UNKNOWN")
COLOUR_PLACEHOLDERS = ("NA", "UNKNOWN")

# Placeholder spellings counted by the data-quality profile.
NA_SPELLINGS = ("NA",)
UNKNOWN_SPELLINGS = ("UNKNOWN", "Unknown")
NOT_APPLICABLE_SPELLINGS = ("NOT APPLICABLE", "Not Applicable")

# Exact labels matched by the analyses (case-sensitive).
MALE = "MALE"
FEMALE = "FEMALE"
ALCOHOL_POSITIVE = "Positive"
ALCOHOL_NEGATIVE = "Negative"
HELMET_NOT_APPLICABLE = "NOT APPLICABLE"
DRIVER_LICENSE = "DRIVER LICENSE"

# Substring that marks a speed offence in charge text ("SPEEDING", "FAILED TO CONTROL SPEED").
SPEED_MARK = "PEED"
# Substring of a property record saying nothing was damaged.
NO_DAMAGE_MARK = "NO DAMAGE"
# Prefix of a damage-scale text that carries a level, as in "DAMAGED 5".
DAMAGED_PREFIX = "DAMAGED"
# A damage level above this counts as severe.
SEVERE_DAMAGE_LEVEL = 4
