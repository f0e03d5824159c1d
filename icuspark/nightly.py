"""The production run: six steps in order, with a test of the score before anything is made from it.

Ingest keeps the good rows of a delivery; every later step reads only those.
The features and the score are rebuilt and the score is tested.  Only a score
that passes leads to a new death model, new risks and a new dashboard extract;
after a failure the earlier ones stay in place.  All steps share one set of
stored intermediate tables, so the chart events are read once for all of them.
Each step replaces its outputs as a whole, so a run that was stopped is simply
started again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import catalog as C
from . import jobs
from .session import output_dir
from .sources.sinks import read_table
from .sources.tables import Tables

log = logging.getLogger(__name__)


def score_faults(stays: DataFrame, scores: DataFrame) -> DataFrame:
    """``icustay_id`` and ``fault``: stays without a score, and scores out of range or unlike their organ scores."""
    total, organs = F.coalesce("sofa", F.lit(0)), sum((F.coalesce(F.col(o), F.lit(0)) for o in C.SOFA_ORGANS), F.lit(0))
    wrong = scores.select("icustay_id", F.when(~total.between(0, 24), "out of range").when(total != organs, "not the sum")
                          .alias("fault")).where(F.col("fault").isNotNull())
    missing = stays.join(scores, "icustay_id", "leftanti").select("icustay_id", F.lit("no score").alias("fault"))
    return wrong.unionByName(missing)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all steps; ``position``, ``step``, ``status`` (done, failed or skipped) and ``n_rows`` of each.

    ``n_rows`` counts the rows kept by ingest, the scores, the faults found by
    the test, and the rows of the later results; it is NULL for a step that was
    skipped or broke off.
    """
    home = output_dir(spark)
    kept = Tables(spark, f"{home}/ingest")
    steps = {
        "ingest": lambda: jobs.ingest_raw_tables(spark, data_dir).agg(F.sum("rows_kept")).first()[0],
        "features": lambda: jobs.publish_first_day(kept)["sofa_first_day"].count(),
        "test": lambda: score_faults(kept.icustays, read_table(spark, f"{home}/first_day/sofa_first_day")).count(),
        "train": lambda: jobs.train_death_model(kept).count(),
        "score": lambda: jobs.publish_risk_scores(kept).count(),
        "extract": lambda: jobs.publish_extract(kept).count(),
    }
    rows, status = [], "done"
    for position, (step, action) in enumerate(steps.items(), 1):
        n_rows = None
        if status != "done":
            status = "skipped"
        else:
            try:
                n_rows = action()
                if step == "test" and n_rows:
                    status = "failed"
            except Exception:
                log.exception("step %s broke off", step)
                status = "failed"
        rows.append((position, step, status, n_rows))
    return spark.createDataFrame(rows, "position int, step string, status string, n_rows long")
