"""Mechanical ventilation episodes per ICU stay, and first-day ventilation summaries.

Episodes are a sessionization over each stay's ventilation observations.
``session_window`` cannot express it: besides the 8-hour gap, extubation
and oxygen therapy also close an episode.  The scan goes day by day and carries
the state at the end of each day forward, so a stay of months is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import hours_between, minutes_between
from ..operators import hours, running


def ventilation_durations(flags: DataFrame) -> DataFrame:
    """Episodes: ``icustay_id, ventnum, starttime, endtime, duration_hours``.

    1. A row opens an episode if the previous row of its class (ventilated or
       extubated, versus the rest) was extubated; or it is oxygen therapy
       without ventilation; or it is ventilated more than 8 h after the
       previous ventilated row.
    2. The running count of openings over all rows of the stay, peers
       included, is the episode id of ventilated or extubated rows.
    3. Groups spanning a positive time with a ventilated row survive and are
       numbered from 1 in time order.
    """
    rows = flags.select("icustay_id", "charttime", "mechvent", "oxygentherapy", "extubated")
    vent = F.col("mechvent") == 1
    in_class = F.coalesce(vent | (F.col("extubated") == 1), F.lit(False))
    order = ["charttime", "mechvent", "extubated", "oxygentherapy"]
    row = F.struct(*order)
    rows = running(rows, "icustay_id", "charttime", {
        "_prev_vent": ("max", F.when(vent, F.col("charttime"))),
        "_prev_in_class": ("max", F.when(in_class, row)),
        "_prev_other": ("max", F.when(~in_class, row))}, order)
    prev_extubated = F.when(in_class, F.col("_prev_in_class.extubated")).otherwise(F.col("_prev_other.extubated"))
    opens = (F.when(prev_extubated == 1, 1)
             .when((F.col("mechvent") == 0) & (F.col("oxygentherapy") == 1), 1)
             .when(vent & (F.col("charttime") > F.col("_prev_vent") + hours(C.VENT_GAP_HOURS)), 1)
             .otherwise(0))
    rows = running(rows.withColumn("_opens", opens), "icustay_id", "charttime", {"_count": ("sum", F.col("_opens"))})
    rows = rows.withColumn("_episode", F.when(in_class, F.col("_count")))
    groups = (rows.where(F.col("_episode").isNotNull())
              .groupBy("icustay_id", "_episode")
              .agg(F.min("charttime").alias("starttime"), F.max("charttime").alias("endtime"),
                   F.max("mechvent").alias("_anyvent"))
              .where((F.col("starttime") != F.col("endtime")) & (F.col("_anyvent") == 1)))
    number = Window.partitionBy("icustay_id").orderBy("_episode")
    return groups.select(
        "icustay_id", F.row_number().over(number).cast("int").alias("ventnum"),
        "starttime", "endtime",
        (minutes_between(F.col("starttime"), F.col("endtime")) / 60.0).alias("duration_hours"))


def ventilation_first_day(stays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per stay: episodes touching ``[intime, intime + 24h]`` and ventilated hours inside it.

    Clipped parts are merged per stay, so overlapping episodes count once.
    """
    st = stays.select("icustay_id", "intime")
    ep = episodes.select(F.col("icustay_id").alias("_eid"), "starttime", "endtime")
    touching = ((F.col("icustay_id") == F.col("_eid")) & (F.col("endtime") >= F.col("intime"))
                & (F.col("starttime") <= F.col("intime") + hours(24)))
    joined = st.join(ep, touching, "inner")
    lo = F.greatest(F.col("starttime"), F.col("intime"))
    hi = F.least(F.col("endtime"), F.col("intime") + hours(24))
    clipped = joined.select("icustay_id", lo.alias("_lo"), hi.alias("_hi"))
    # Merge overlaps: each part contributes what lies beyond the furthest end so far.
    w = (Window.partitionBy("icustay_id").orderBy("_lo", "_hi")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("_hi").over(w)
    start = F.when(reach.isNull(), F.col("_lo")).otherwise(F.greatest(F.col("_lo"), reach))
    piece = F.greatest(hours_between(start, F.col("_hi")), F.lit(0.0))
    per_stay = (clipped.withColumn("_piece", piece)
                .groupBy("icustay_id")
                .agg(F.count("*").cast("int").alias("n_episodes"),
                     F.sum("_piece").alias("vent_hours")))
    out = st.select("icustay_id").join(per_stay, "icustay_id", "left")
    n = F.coalesce(F.col("n_episodes"), F.lit(0)).cast("int")
    return out.select("icustay_id", (n > 0).alias("ventilated"), n.alias("n_episodes"),
                      F.coalesce(F.col("vent_hours"), F.lit(0.0)).alias("vent_hours"))
