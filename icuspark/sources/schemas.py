"""Declared schemas of the twelve raw tables, as Spark DDL."""

from __future__ import annotations

from pyspark.sql import types as T

_GAS_DOUBLES = ("so2, po2, pco2, fio2, aado2, ph, baseexcess, bicarbonate, totalco2, "
                "hematocrit, hemoglobin, carboxyhemoglobin, methemoglobin, chloride, "
                "calcium, temperature, potassium, sodium, lactate, glucose, intubated, "
                "tidalvolume, ventilationrate, ventilator, peep, o2flow, requiredo2")

RAW_DDL = {
    "icustays": "icustay_id BIGINT, subject_id BIGINT, hadm_id BIGINT, dbsource STRING, "
                "first_careunit STRING, intime TIMESTAMP_NTZ, outtime TIMESTAMP_NTZ, los DOUBLE",
    "chartevents": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, icustay_id BIGINT, "
                   "itemid INT, charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, value STRING, "
                   "valuenum DOUBLE, valueuom STRING, warning INT, error INT",
    "labevents": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, itemid INT, "
                 "charttime TIMESTAMP_NTZ, value STRING, valuenum DOUBLE, valueuom STRING, "
                 "flag STRING",
    "outputevents": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, icustay_id BIGINT, "
                    "charttime TIMESTAMP_NTZ, itemid INT, value DOUBLE, valueuom STRING, "
                    "storetime TIMESTAMP_NTZ, iserror INT",
    "inputevents_cv": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, icustay_id BIGINT, "
                      "charttime TIMESTAMP_NTZ, itemid INT, amount DOUBLE, amountuom STRING, "
                      "rate DOUBLE, rateuom STRING, storetime TIMESTAMP_NTZ, orderid BIGINT, "
                      "linkorderid BIGINT, stopped STRING",
    "inputevents_mv": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, icustay_id BIGINT, "
                      "starttime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, itemid INT, amount DOUBLE, "
                      "amountuom STRING, rate DOUBLE, rateuom STRING, storetime TIMESTAMP_NTZ, "
                      "orderid BIGINT, linkorderid BIGINT, patientweight DOUBLE, "
                      "statusdescription STRING",
    "noteevents": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, chartdate DATE, "
                  "charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, category STRING, "
                  "description STRING, iserror STRING, text STRING",
    "blood_gas_first_day": "subject_id BIGINT, hadm_id BIGINT, icustay_id BIGINT, "
                           "charttime TIMESTAMP_NTZ, specimen STRING, "
                           + ", ".join(f"{c.strip()} DOUBLE" for c in _GAS_DOUBLES.split(",")),
    "ventilation_classification": "icustay_id BIGINT, charttime TIMESTAMP_NTZ, mechvent INT, "
                                  "oxygentherapy INT, extubated INT, selfextubated INT",
    "admissions": "hadm_id BIGINT, subject_id BIGINT, admittime TIMESTAMP_NTZ, "
                  "dischtime TIMESTAMP_NTZ, deathtime TIMESTAMP_NTZ, admission_type STRING, "
                  "admission_location STRING, discharge_location STRING, insurance STRING, "
                  "diagnosis STRING, hospital_expire_flag INT",
    "patients": "subject_id BIGINT, gender STRING, dob TIMESTAMP_NTZ, dod TIMESTAMP_NTZ, "
                "expire_flag INT",
    "d_items": "itemid INT, label STRING, abbreviation STRING, dbsource STRING, "
               "linksto STRING, category STRING, unitname STRING",
}

RAW_TABLES = tuple(RAW_DDL)
# Prepared tables that only jobs beyond the first day read.
LATER_DDL = {"blood_gas_later_days": RAW_DDL["blood_gas_first_day"]}

# Tables whose rows carry a delivery id; copies sharing it are identical.
ROW_ID_TABLES = ("chartevents", "labevents", "outputevents", "inputevents_cv",
                 "inputevents_mv", "noteevents")
# Dimension tables whose first column must be present and unique.
KEYED_TABLES = {"icustays": "icustay_id", "admissions": "hadm_id",
                "patients": "subject_id", "d_items": "itemid"}


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
          "STRING": T.StringType(), "DATE": T.DateType(),
          "TIMESTAMP_NTZ": T.TimestampNTZType()}


def schema_of(name: str) -> T.StructType:
    """Declared StructType of a raw table; every column is nullable."""
    fields = []
    for part in (RAW_DDL | LATER_DDL)[name].split(","):
        column, type_name = part.split()
        fields.append(T.StructField(column, _TYPES[type_name], True))
    return T.StructType(fields)
