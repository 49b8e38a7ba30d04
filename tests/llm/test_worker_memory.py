"""Tests for Python worker memory usage during and after a task."""

import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from tallyhouse.llm import batches, substring_dedup


def test_task_releases_memory_before_and_after_processing(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "_release_memory", lambda: events.append("released"))
    for batch in batches.releasing(iter)(["first", "second"]):
        events.append(batch)
    assert events == ["released", "first", "second", "released"]


def test_window_hashing_peak_memory_is_about_twice_output_size():
    # The texts are synthetic.
    texts = [" ".join(f"w{i}" for i in range(1000))] * 1000
    batch = pa.record_batch({"id": range(1000), "variant": [0] * 1000, "text": texts})
    tracemalloc.start()
    try:
        windows, second_hashes = substring_dedup._window_occurrences(batch, window=20)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        len(windows) == 981_000
        and len(set(windows["hash"])) == len(set(second_hashes)) == 981
    )
    assert peak_bytes < 2.2 * (windows.nbytes + second_hashes.nbytes)


@pytest.mark.parametrize("own_limit", [None, 2**20])
def test_stage_applies_default_arrow_batch_limit_unless_configured(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(batches.BATCH_BYTES_SETTING, own_limit)
    docs = session.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a ', 50000) AS text"
    )
    corpus_pipeline.encode_texts(session, docs, "")
    sizes_df = docs.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter
        ),
        "size long",
    )
    assert max(row.size for row in sizes_df.collect()) < 1.2 * (
        own_limit or batches.BATCH_BYTES
    )
