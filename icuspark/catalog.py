"""Clinical constants: item codes, plausibility bounds, conversions and score bands.

Every value here must equal the published first-day definitions for the
results to be right, so they are written out plainly.  Generic operators know
nothing about medicine; the plans build their expressions from these tables.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Bound:
    """A plausibility range; open at both ends unless marked closed."""

    lo: float | None
    hi: float | None
    lo_closed: bool = False
    hi_closed: bool = False


# Vital signs: concept -> list of (item codes, valid raw range, convert °F to °C).
# Bounds apply to the raw value, before conversion.
VITALS = {
    "heartrate": [((211, 220045), Bound(0, 300), False)],
    "sysbp": [((51, 442, 455, 6701, 220179, 220050), Bound(0, 400), False)],
    "diasbp": [((8368, 8440, 8441, 8555, 220180, 220051), Bound(0, 300), False)],
    "meanbp": [((456, 52, 6702, 443, 220052, 220181, 225312), Bound(0, 300), False)],
    "resprate": [((615, 618, 220210, 224690), Bound(0, 70), False)],
    "tempc": [((223761, 678), Bound(70, 120), True),
              ((223762, 676), Bound(10, 50), False)],
    "spo2": [((646, 220277), Bound(0, 100, hi_closed=True), False)],
    "glucose": [((807, 811, 1529, 3745, 3744, 225664, 220621, 226537), Bound(0, None), False)],
}
VITAL_CONCEPTS = list(VITALS)

# Laboratory analytes in output order: concept -> (item codes, cap).  A value
# must be above 0; a value above the cap becomes NULL but its row still counts.
LABS = {
    "aniongap": ((50868,), 10000),
    "albumin": ((50862,), 10),
    "bands": ((51144,), 100),
    "bicarbonate": ((50882,), 10000),
    "bilirubin": ((50885,), 150),
    "creatinine": ((50912,), 150),
    "chloride": ((50806, 50902), 10000),
    "glucose": ((50809, 50931), 10000),
    "hematocrit": ((50810, 51221), 100),
    "hemoglobin": ((50811, 51222), 50),
    "lactate": ((50813,), 50),
    "platelet": ((51265,), 10000),
    "potassium": ((50822, 50971), 30),
    "ptt": ((51275,), 150),
    "inr": ((51237,), 50),
    "pt": ((51274,), 150),
    "sodium": ((50824, 50983), 200),
    "bun": ((51006,), 300),
    "wbc": ((51300, 51301), 1000),
}
LAB_CONCEPTS = list(LABS)

# Urine output codes of the older (carevue) and newer (metavision) systems.
URINE_CV = (40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056,
            40405, 40428, 40086, 40096, 40651)
URINE_MV = (226559, 226560, 226561, 226584, 226563, 226564, 226565, 226567,
            226557, 226558, 227488, 227489)
URINE_ITEMS = URINE_CV + URINE_MV
# Genitourinary irrigant: positive volumes are subtracted from urine output.
IRRIGANT_ITEM = 227488

# Glasgow Coma Scale components: concept -> item codes (older, newer system).
GCS_ITEMS = {"verbal": (723, 223900), "motor": (454, 223901), "eyes": (184, 220739)}
# Text values that mean "intubated, verbal not assessable": (item code, exact text).
GCS_INTUBATED_TEXT = ((723, "1.0 ET/Trach"), (223900, "No Response-ETT"))
# Defaults when a component is missing: motor 6, verbal 5, eyes 4.
GCS_DEFAULTS = {"motor": 6, "verbal": 5, "eyes": 4}
GCS_PREVIOUS_HOURS = 6

# Body weight codes and their factor to kilograms.
WEIGHT_KG_ITEMS = (762, 763, 3723, 3580, 226512)
WEIGHT_LB_ITEM = 3581
WEIGHT_OZ_ITEM = 3582
LB_TO_KG = 0.45359237
OZ_TO_KG = 0.0283495231

# Peripheral oxygen saturation codes, valid in (0, 100].
SPO2_ITEMS = (646, 220277)
# Inspired oxygen fraction codes.
FIO2_FRACTION_OR_PERCENT_ITEM = 223835   # x100 in (0, 1], kept in [21, 100]
FIO2_UNCHECKED_ITEMS = (3420, 3422)      # percent, passed through
FIO2_FRACTION_ITEM = 190                 # x100 in (0.20, 1)
FIO2_ITEMS = (3420, 3422, 190, 223835)

# Fixed logistic model for "this blood-gas sample is arterial":
# intercept, po2 coefficient, then (feature, coef, mean, offset) in order.
# A missing feature contributes coef*mean + offset.
SPECIMEN_INTERCEPT = -0.02544
SPECIMEN_PO2_COEF = 0.04598
SPECIMEN_TERMS = (
    ("spo2", -0.15356, 97.49420, 0.13429),
    ("fio2_chartevents", 0.00621, 51.49550, -0.24958),
    ("hemoglobin", 0.10559, 10.32307, 0.05954),
    ("so2", 0.13251, 93.66539, -0.23172),
    ("pco2", -0.01511, 42.08866, -0.01630),
    ("fio2", 0.01480, 63.97836, -0.31142),
    ("aado2", -0.00200, 442.21186, -0.01328),
    ("bicarbonate", -0.03220, 22.96894, -0.06535),
    ("totalco2", 0.05384, 24.72632, -0.01405),
    ("lactate", 0.08202, 3.06436, 0.06038),
    ("ph", 0.10956, 7.36233, -0.00617),
    ("o2flow", 0.00848, 7.59362, -0.35803),
)
SPECIMEN_THRESHOLD = 0.75
SPO2_LOOKBACK_HOURS = 2
FIO2_LOOKBACK_HOURS = 4

# Blood-gas columns after the sample keys, as the arterial table lists them.
GAS_MEASURES = ("so2", "po2", "pco2", "fio2", "aado2")
GAS_TAIL = ("ph", "baseexcess", "bicarbonate", "totalco2", "hematocrit", "hemoglobin",
            "carboxyhemoglobin", "methemoglobin", "chloride", "calcium", "temperature",
            "potassium", "sodium", "lactate", "glucose", "intubated", "tidalvolume",
            "ventilationrate", "ventilator", "peep", "o2flow", "requiredo2")

# Vasopressors.  Older system: codes divided by body weight, and codes used as
# charted; newer system: one code per drug.
PRESSORS_CV_PER_KG = {"norepinephrine": (30047,), "epinephrine": (30044,)}
PRESSORS_CV_AS_IS = {"norepinephrine": (30120,), "epinephrine": (30119, 30309),
                     "dopamine": (30043, 30307), "dobutamine": (30042, 30306)}
PRESSORS_MV = {"norepinephrine": 221906, "epinephrine": 221289,
               "dopamine": 221662, "dobutamine": 221653}
PRESSOR_DRUGS = ("norepinephrine", "epinephrine", "dopamine", "dobutamine")
MV_EXCLUDED_STATUS = "Rewritten"

# Ventilation episodes: a ventilated row more than this many hours after the
# previous ventilated row opens a new episode.
VENT_GAP_HOURS = 8

# Echocardiography note fields: column -> Java regex with one capture group.
# Patterns are unanchored and case-sensitive; (?d) makes "." stop only at
# "\n", so a carriage return before the newline is captured.
ECHO_CLOCK_PATTERN = r"(?d)Date/Time: .+? at ([0-9]+:[0-9]{2})"
ECHO_FIELDS = (
    ("indication", r"(?d)Indication: (.*?)\n", "text"),
    ("height_in", r"(?d)Height: \(in\) ([0-9]+)", "number"),
    ("weight_lb", r"(?d)Weight \(lb\): ([0-9]+)\n", "number"),
    ("bsa_m2", r"(?d)BSA \(m2\): ([0-9]+) m2\n", "number"),
    ("bp_raw", r"(?d)BP \(mm Hg\): (.+)\n", "text"),
    ("bp_sys", r"(?d)BP \(mm Hg\): ([0-9]+)/[0-9]+?\n", "number"),
    ("bp_dias", r"(?d)BP \(mm Hg\): [0-9]+/([0-9]+?)\n", "number"),
    ("hr", r"(?d)HR \(bpm\): ([0-9]+?)\n", "number"),
    ("status", r"(?d)Status: (.*?)\n", "text"),
    ("test", r"(?d)Test: (.*?)\n", "text"),
    ("doppler", r"(?d)Doppler: (.*?)\n", "text"),
    ("contrast", r"(?d)Contrast: (.*?)\n", "text"),
    ("technical_quality", r"(?d)Technical Quality: (.*?)\n", "text"),
)
ECHO_CATEGORY = "Echo"
# Column names of the standalone-script variant of the echo table.
ECHO_ORIGINAL_NAMES = {"height_in": "height", "weight_lb": "weight", "bsa_m2": "bsa",
                       "bp_raw": "bp", "bp_sys": "bpsys", "bp_dias": "bpdias",
                       "technical_quality": "technicalquality"}

# SOFA score bands: (score, comparison, threshold) tried in order; the first
# true rule wins.  Comparisons: "<", "<=", ">", ">=".
SOFA_COAGULATION = ((4, "<", 20), (3, "<", 50), (2, "<", 100), (1, "<", 150))
SOFA_LIVER = ((4, ">=", 12), (3, ">=", 6), (2, ">=", 2), (1, ">=", 1.2))
SOFA_CNS_RANGES = ((1, 13, 14), (2, 10, 12), (3, 6, 9))  # inclusive ranges; <6 scores 4
SOFA_ORGANS = ("respiration", "coagulation", "liver", "cardiovascular", "cns", "renal")

# Ages above this many years are masked birth dates (shifted some 300 years).
MASKED_AGE_YEARS = 150
MASKED_AGE_VALUE = 90.0

# Risk bands of the death model: below 0.1 low, below 0.3 medium, else high.
RISK_BANDS = ((0.1, "low"), (0.3, "medium"))
