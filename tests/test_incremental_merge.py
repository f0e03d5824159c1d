"""Merging new event rows into the score table equals scoring all rows at once.

The test cuts each event table of the ``odd`` copy at a chart time: rows
before it are the earlier delivery, the rest (NULL times included) arrive
later.  A replayed batch must change nothing.
"""

import os
import tempfile

from pyspark.sql import functions as F

from icuspark import jobs
from icuspark.plans import sofa
from icuspark.sources.tables import Tables
from icuspark.streaming.score import SCORE_STREAMS, merge_new_rows, merge_unseen_rows, score_table

from .compare import assert_same_frames

TIME = {"inputevents_mv": "starttime", "noteevents": "chartdate"}


def test_merge_equals_full_score_and_replay_is_a_no_op(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, data_dir)
    cutoff = t.chartevents.agg(F.percentile_approx("charttime", 0.5)).first()[0]
    earlier, later = {}, {}
    for name in SCORE_STREAMS:
        before = F.col(TIME.get(name, "charttime")).cast("timestamp_ntz") < F.lit(cutoff)
        earlier[name] = t.get(name).where(before)
        later[name] = t.get(name).where(~F.coalesce(before, F.lit(False)))
    home = tempfile.mkdtemp(prefix="merge-")
    table = score_table(spark, t.icustays, f"{home}/table", f"{home}/work", buckets=8)

    assert merge_new_rows(table, earlier, 0)
    assert_same_frames(table.read(sofa.SCORE_COLUMNS), sofa.sofa_first_day(sofa.Inputs(t.icustays, **earlier)))

    assert merge_new_rows(table, later, 1)
    assert not merge_new_rows(table, later, 1)
    assert_same_frames(table.read(sofa.SCORE_COLUMNS), jobs.sofa_scores(spark, data_dir))


def test_rows_added_to_the_tables_are_merged_and_known_rows_are_not(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, data_dir)
    full = {name: t.get(name) for name in SCORE_STREAMS}
    first = full | {"labevents": t.labevents.where("row_id % 2 = 0"), "outputevents": t.outputevents.limit(0)}
    home = tempfile.mkdtemp(prefix="merge-")
    table = score_table(spark, t.icustays, f"{home}/table", f"{home}/work", buckets=2)
    assert merge_unseen_rows(table, first) == 1
    # As if the next batch had been interrupted after its first table.
    labs = table.unseen("labevents", table.with_unit(t.labevents.where("row_id % 4 = 1")))
    table.add_rows("labevents", labs, 1)
    assert merge_unseen_rows(table, full) == 2
    assert merge_unseen_rows(table, full) == 0
    assert_same_frames(table.read(sofa.SCORE_COLUMNS), jobs.sofa_scores(spark, data_dir))
