"""Streams end with the same tables as the batch jobs, across restarts.

Each test cuts a raw table into several files (its own input, made from the
``odd`` copy that holds NULLs, repeated rows and repeated keys), streams the
first files, stops, adds the rest and resumes from the same checkpoint, one
file per micro-batch.  The final table must equal the batch job's result.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from icuspark import jobs
from icuspark.sources.tables import read_raw, table_path
from icuspark.streaming import store, streams
from icuspark.streaming import jobs as stream_jobs
from icuspark.streaming.score import SCORE_STREAMS

from .compare import assert_same_frames

PARTS = 4


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def split_table(data_dir: str, name: str, folder: str, shuffle: bool = False) -> list[str]:
    """Write table ``name`` as PARTS files with increasing modification times."""
    table = pq.read_table(table_path(data_dir, name))
    if shuffle:
        # A fixed permutation: rows arrive in an order unrelated to time.
        order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
        table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def hide(paths: list[str]) -> list[tuple[str, str]]:
    """Move files out of the watched folder, into a sibling holding folder."""
    moves = []
    for path in paths:
        held = os.path.join(os.path.dirname(path) + "-held", os.path.basename(path))
        os.makedirs(os.path.dirname(held), exist_ok=True)
        os.rename(path, held)
        moves.append((path, held))
    return moves


def reveal(moves: list[tuple[str, str]]) -> None:
    for path, held in moves:
        os.rename(held, path)


def staged_run(files: list[str], run):
    """Hide the later files, run, reveal them, run again (a stop and a restart)."""
    moves = hide(files[PARTS // 2:])
    run()
    reveal(moves)
    run()


def test_chartevents_dedup_stream(spark, odd_dir):
    home = tempfile.mkdtemp(prefix="dedup-")
    src = os.path.join(home, "src")
    files = split_table(odd_dir, "chartevents", src)
    staged_run(files, lambda: streams.chartevents_dedup_stream(
        spark, src, f"{home}/out", f"{home}/ckpt", max_files_per_trigger=1))
    got = spark.read.parquet(f"{home}/out")
    expected = jobs.chartevents_dedup(spark, odd_dir)
    assert_same_frames(got.select(*expected.columns), expected)


def test_vitals_first_day_stream(spark, odd_dir):
    home = tempfile.mkdtemp(prefix="vitals-")
    src = os.path.join(home, "src")
    files = split_table(odd_dir, "chartevents", src, shuffle=True)
    stays = read_raw(spark, odd_dir, "icustays")
    staged_run(files, lambda: streams.vitals_first_day_stream(
        spark, src, stays, f"{home}/out", f"{home}/work", f"{home}/ckpt", buckets=8,
        max_files_per_trigger=1))
    got = store.read_result(spark, f"{home}/out", stream_jobs.VITAL_COLUMNS)
    assert_same_frames(got, jobs.vitals_first_day(spark, odd_dir))


def test_urine_output_first_day_stream(spark, odd_dir):
    home = tempfile.mkdtemp(prefix="urine-")
    src = os.path.join(home, "src")
    files = split_table(odd_dir, "outputevents", src)
    stays = read_raw(spark, odd_dir, "icustays")
    staged_run(files, lambda: streams.urine_output_first_day_stream(
        spark, src, stays, f"{home}/out", f"{home}/work", f"{home}/ckpt", buckets=8,
        max_files_per_trigger=1))
    expected = jobs.urine_output_first_day(spark, odd_dir)
    got = store.read_result(spark, f"{home}/out", expected.columns)
    assert_same_frames(got, expected)


def test_ventilation_durations_stream_any_order(spark, odd_dir):
    home = tempfile.mkdtemp(prefix="vent-")
    src = os.path.join(home, "src")
    files = split_table(odd_dir, "ventilation_classification", src, shuffle=True)
    staged_run(files, lambda: streams.ventilation_durations_stream(
        spark, src, f"{home}/out", f"{home}/work", f"{home}/ckpt", buckets=8,
        max_files_per_trigger=1))
    expected = jobs.ventilation_durations(spark, odd_dir)
    got = store.read_result(spark, f"{home}/out", expected.columns)
    assert_same_frames(got, expected)


def test_echo_data_stream(spark, odd_dir):
    home = tempfile.mkdtemp(prefix="echo-")
    src = os.path.join(home, "src")
    files = split_table(odd_dir, "noteevents", src)
    staged_run(files, lambda: streams.echo_data_stream(
        spark, src, f"{home}/out", f"{home}/ckpt", max_files_per_trigger=1))
    expected = jobs.echo_data(spark, odd_dir)
    assert_same_frames(spark.read.parquet(f"{home}/out").select(*expected.columns), expected)


def test_sofa_first_day_stream(spark, odd_dir):
    home = tempfile.mkdtemp(prefix="sofa-")
    sources, files = {}, []
    for name in SCORE_STREAMS:
        sources[name] = os.path.join(home, "src", name)
        files += split_table(odd_dir, name, sources[name])
    moves = hide([f for f in files if int(os.path.basename(f)[5:8]) >= PARTS // 2])
    stays = read_raw(spark, odd_dir, "icustays")

    def run():
        streams.sofa_first_day_stream(spark, sources, stays, f"{home}/out", f"{home}/work",
                                      f"{home}/ckpt", buckets=8, max_files_per_trigger=2)
    run()
    reveal(moves)
    run()
    expected = jobs.sofa_scores(spark, odd_dir)
    got = store.read_result(spark, f"{home}/out", expected.columns)
    assert_same_frames(got, expected)
    # Batches are stored by column, not held in memory as whole rows.
    assert set(SCORE_STREAMS) < set(spark.read.parquet(f"{home}/work/_batches/*").columns)
