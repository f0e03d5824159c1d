"""Small made-up input tables: rows as dicts, every column not named is NULL."""

import datetime as dt

from icuspark.plans.sofa import Inputs
from icuspark.sources.schemas import RAW_TABLES, schema_of

T0 = dt.datetime(2130, 5, 1, 10)
HOUR = dt.timedelta(hours=1)
KEYS = {"subject_id": 1, "hadm_id": 10, "icustay_id": 100}


def table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def inputs(spark, **tables):
    """The score's inputs, by default one stay from ``T0`` without any events."""
    tables.setdefault("icustays", [{**KEYS, "intime": T0, "outtime": T0 + 60 * HOUR}])
    names = [f for f in RAW_TABLES if f in Inputs.__dataclass_fields__]
    return Inputs(**{name: table(spark, name, tables.get(name, [])) for name in names})


def charted(itemid, hours, number, **more):
    """A chart row some hours after ``T0``."""
    at = T0 + hours * HOUR
    return {**KEYS, "row_id": hash((itemid, hours, number)) % 10**9, "itemid": itemid, "charttime": at, "storetime": at,
            "value": str(number), "valuenum": number, **more}
