"""History of the first-day score as late rows revise it, by the midnights at which each version held.

The score is refreshed every midnight from the rows known by then.  It can only
change at a midnight before which a row of the stay became known, so a stay is
scored at these midnights alone.  Each (stay, midnight) becomes a stay of its own
with the rows known by then, and the usual score plan runs over all of them at once.

Stored are the beginnings of versions, in one partition per midnight.  A version
ends where the next begins, so a refresh adds rows and never rewrites closed versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import catalog as C
from ..operators import filter_items, hours
from . import sofa

# When a row became known: the first of these columns that has a value.
KNOWN_AT = {
    "chartevents": ("storetime", "charttime"), "labevents": ("charttime",), "outputevents": ("storetime", "charttime"),
    "inputevents_cv": ("storetime", "charttime"), "inputevents_mv": ("storetime", "starttime"),
    "noteevents": ("storetime", "charttime", "chartdate"), "blood_gas_first_day": ("charttime",),
    "ventilation_classification": ("charttime",)}
BY_STAY = ("chartevents", "outputevents", "inputevents_cv", "inputevents_mv", "blood_gas_first_day", "ventilation_classification")
# Hours around ``intime`` that a first-day score can look at; notes reach back a week and are dated by day.
REACH = {"chartevents": ("charttime", -24, 24), "labevents": ("charttime", -6, 24), "outputevents": ("charttime", 0, 24),
         "inputevents_cv": ("charttime", 0, 24), "inputevents_mv": ("starttime", 0, 24),
         "noteevents": ("chartdate", -8 * 24, 24)}
SCORES = ["sofa", *C.SOFA_ORGANS]


def next_midnight(time: Column) -> Column:
    """The first midnight at or after a time."""
    day = F.to_date(time)
    return F.when(day.cast("timestamp_ntz") == time, day).otherwise(F.date_add(day, 1)).cast("timestamp_ntz")


def _known_rows(inp: sofa.Inputs, name: str) -> DataFrame:
    """Rows of an event table in reach of a stay's first day: ``_stay``, ``_hadm``, ``_known`` (a midnight) and the row."""
    events = getattr(inp, name)
    stays = inp.icustays.select(F.col("icustay_id").alias("_stay"), F.col("subject_id").alias("_subject"),
                                F.col("hadm_id").alias("_hadm"), F.col("intime").alias("_intime"))
    if name in BY_STAY:
        same = F.col("icustay_id") == F.col("_stay")
    elif name == "labevents":
        same = (F.col("subject_id") == F.col("_subject")) & (F.col("hadm_id") == F.col("_hadm"))
    else:
        same = F.col("hadm_id") == F.col("_hadm")
    if name in REACH:
        time, first, last = REACH[name]
        same = same & (F.col(time) >= F.col("_intime") + hours(first)) & (F.col(time) <= F.col("_intime") + hours(last))
    known = F.coalesce(*[F.col(c).cast("timestamp_ntz") for c in KNOWN_AT[name]])
    return events.join(stays, same).select("_stay", "_hadm", next_midnight(known).alias("_known"), *events.columns)


def _ventilation_in_reach(inp: sofa.Inputs) -> DataFrame:
    """Ventilation rows up to the first ventilated or extubated one after a stay's last first-day gas.

    The score looks up these gases in the episodes.  That row settles whether the
    last gas lies inside one; what follows changes only episodes after it.
    """
    flags = inp.ventilation_classification
    last = inp.blood_gas_first_day.groupBy(F.col("icustay_id").alias("_gas_stay")).agg(F.max("charttime").alias("_last_gas"))
    with_gas = flags.join(last, F.col("icustay_id") == F.col("_gas_stay"))
    in_class = (F.col("mechvent") == 1) | (F.col("extubated") == 1)
    settled = (with_gas.where(in_class & (F.col("charttime") > F.col("_last_gas")))
               .groupBy(F.col("icustay_id").alias("_settled_stay")).agg(F.min("charttime").alias("_settled")))
    return (with_gas.join(settled, F.col("icustay_id") == F.col("_settled_stay"), "left")
            .where(F.col("_settled").isNull() | (F.col("charttime") <= F.col("_settled"))).select(*flags.columns))


def _refreshes(inp: sofa.Inputs, after: dt.datetime | None, upto: dt.datetime | None) -> DataFrame:
    """``_stay``, ``midnight`` and ``_case``, a number of its own, for every midnight at which a stay's score can change."""
    entry = inp.icustays.select(F.col("icustay_id").alias("_stay"), next_midnight(F.col("intime") + hours(24)).alias("_entry"))
    times = entry.select("_stay", F.col("_entry").alias("midnight"))
    for name in KNOWN_AT:
        times = times.union(_known_rows(inp, name).select("_stay", "_known").distinct())
    found = times.join(entry, "_stay").where("midnight >= _entry").select("_stay", "midnight").distinct()
    if after is not None:
        found = found.where(F.col("midnight") > F.lit(after))
    if upto is not None:
        found = found.where(F.col("midnight") <= F.lit(upto))
    return found.withColumn("_case", F.xxhash64("_stay", "midnight"))


def scores_at_refreshes(inp: sofa.Inputs, store: Callable[[DataFrame], DataFrame], after: dt.datetime | None = None,
                        upto: dt.datetime | None = None) -> DataFrame:
    """The score of every stay at each midnight beyond ``after`` and up to ``upto`` at which it can change.

    ``store`` writes a DataFrame and reads it back; the cases and the rows they see are used by many parts of the score.
    """
    chart = store(filter_items(inp.chartevents, sofa.score_chart_items()))
    inp = replace(inp, chartevents=chart, noteevents=inp.noteevents.where(F.col("category") == C.ECHO_CATEGORY),
                  ventilation_classification=store(_ventilation_in_reach(inp)))
    cases = store(_refreshes(inp, after, upto))
    seen = {}
    for name in KNOWN_AT:
        rows = _known_rows(inp, name).join(cases.withColumnRenamed("_stay", "_s"), (F.col("_stay") == F.col("_s"))
                                           & (F.col("_known") <= F.col("midnight")))
        # The case stands for the stay and for its admission; rows charted under another admission keep theirs.
        own = {"icustay_id": F.col("_case"),
               "hadm_id": F.when(F.col("hadm_id") == F.col("_hadm"), F.col("_case")).otherwise(F.col("hadm_id"))
               if "hadm_id" in rows.columns else None,
               # One delivery is seen by several cases.
               "row_id": F.xxhash64("row_id", "_case") if "row_id" in rows.columns else None}
        seen[name] = rows.select(*[own[c].alias(c) if c in own else F.col(c) for c in getattr(inp, name).columns])
    seen["chartevents"] = store(seen["chartevents"])
    stays = inp.icustays.join(cases, F.col("icustay_id") == F.col("_stay"))
    seen["icustays"] = stays.select(*[F.col("_case").alias(c) if c in ("icustay_id", "hadm_id") else F.col(c)
                                      for c in inp.icustays.columns])
    scored = sofa.sofa_first_day(sofa.Inputs(**seen), "original")
    names = stays.select("_case", "midnight", *sofa.KEYS)
    return scored.select(F.col("icustay_id").alias("_scored"), *SCORES).join(names, F.col("_scored") == F.col("_case")).select(
        *sofa.KEYS, F.col("midnight").alias("valid_from"), *SCORES)


def new_versions(scores: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The scores that differ from those of the refresh before; ``latest`` holds the versions valid so far."""
    if latest is not None:
        scores = scores.withColumn("_new", F.lit(True)).unionByName(latest.select(*scores.columns, F.lit(False).alias("_new")))
    else:
        scores = scores.withColumn("_new", F.lit(True))
    now = F.struct(*SCORES)
    before = F.lag(now).over(Window.partitionBy("icustay_id").orderBy("valid_from"))
    return scores.withColumn("_before", before).where(F.col("_new") & ~now.eqNullSafe(F.col("_before"))).drop("_new", "_before")


def with_validity(versions: DataFrame) -> DataFrame:
    """Numbers the stored versions of each stay and ends each where the next begins."""
    stay = Window.partitionBy("icustay_id").orderBy("valid_from")
    return versions.select(*sofa.KEYS, F.row_number().over(stay).alias("version"), "valid_from",
                           F.lead("valid_from").over(stay).alias("valid_to"), *SCORES)
