"""Patient timelines in order across files, numbered like a sort of each patient's rows."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from icuspark import jobs
from icuspark.sources.tables import Tables

from .conftest import data_root


def test_timeline_of_odd_rows(spark):
    data_dir = os.path.join(data_root(), "odd")
    written = jobs.patient_timeline(spark, data_dir)
    rows = written.collect()
    own = {}
    for r in rows:
        own.setdefault(r.subject_id, []).append(r)
    for events in own.values():
        events.sort(key=lambda r: r.seq)
        assert [r.seq for r in events] == list(range(1, len(events) + 1))
        order = [(r.event_time, r.source, r.event_id, r.event or "") for r in events]
        assert order == sorted(order)
    t = Tables(spark, data_dir)
    chart = t.chartevents.where("coalesce(error, 0) = 0").select("row_id").distinct().count()
    moments = sum(t.admissions.where(F.col(c).isNotNull()).count() for c in ("admittime", "dischtime", "deathtime"))
    counts = {r.source: r["count"] for r in written.groupBy("source").count().collect()}
    assert counts["chartevents"] == chart and counts["admissions"] == moments
    ranges = []
    for path in written.inputFiles():
        ids = pq.read_table(path.removeprefix("file://"), columns=["subject_id", "seq"]).to_pylist()
        places = [(r["subject_id"], r["seq"]) for r in ids]
        assert places == sorted(places)
        ranges += [(places[0], places[-1])] if places else []
    assert all(a[1] < b[0] for a, b in zip(sorted(ranges), sorted(ranges)[1:]))
