"""Streaming ledgers equal their batch views whatever the batches, and a
restart resumes without loss or double counting."""

from tripyard.operators.ledger import current_stage_state, detect_changes
from tripyard.streaming.ledger_streams import run_source_change_stream, run_stage_state_stream

from compare import same_rows


def _split(spark, df, folder, parts):
    """Write the table as several files, newest rows first, to arrive in batches."""
    ordered = df.orderBy(df.columns[-1], ascending=False) if "observed_at" not in df.columns else df.orderBy(
        "observed_at", ascending=False)
    rows = ordered.collect()
    step = max(1, len(rows) // parts + 1)
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_stage_state_stream_matches_batch(spark, data_dir, scratch_dir):
    markers = spark.read.parquet(f"{data_dir}/sf0.001/stage_markers.parquet")
    src = f"{scratch_dir}/in"
    _split(spark, markers, f"{scratch_dir}/staging", 3)
    import shutil

    shutil.copytree(f"{scratch_dir}/staging/part0", f"{src}/part0")
    first = run_stage_state_stream(spark, f"{src}/*", markers.schema, f"{scratch_dir}/work")
    assert first.count() > 0
    for i in (1, 2):
        shutil.copytree(f"{scratch_dir}/staging/part{i}", f"{src}/part{i}")
    final = run_stage_state_stream(spark, f"{src}/*", markers.schema, f"{scratch_dir}/work")
    want = current_stage_state(markers)
    ok, msg = same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in want.select(*final.columns).collect()])
    assert ok, msg


def test_source_change_stream_matches_batch_out_of_order(spark, data_dir, scratch_dir):
    obs = spark.read.parquet(f"{data_dir}/sf0.001/source_observations.parquet")
    parts = _split(spark, obs, f"{scratch_dir}/in", 4)
    assert parts
    got = run_source_change_stream(spark, f"{scratch_dir}/in/*", obs.schema, f"{scratch_dir}/work", 1)
    want = detect_changes(obs)
    ok, msg = same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
    assert ok, msg
