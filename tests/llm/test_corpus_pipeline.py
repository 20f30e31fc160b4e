"""The corpus pipeline: a stopped run goes on where it was, and every stage keeps clean documents."""

import os
import tempfile

import corpus_pipeline
import pyarrow.parquet as pq
import pytest


def test_a_stopped_run_repeats_no_finished_stage(spark, data_root, monkeypatch):
    data_dir, calls = tempfile.mkdtemp(prefix="run-"), []
    for name in ("documents", "labels", "benchmark"):  # tables of its own, for which nothing is stored yet
        pq.write_table(pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet")), f"{data_dir}/{name}.parquet")

    def counted(name, stage, stop=False):
        def run(*args):
            calls.append(name)
            if stop:
                raise KeyboardInterrupt
            return stage(*args)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, stop=k == 2) for k, (n, s) in enumerate(stages)])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, data_dir)
    assert calls == ["toxicity", "line_dedup", "near_duplicates"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    packed = corpus_pipeline.run(spark, data_dir)
    assert calls[3:] == ["near_duplicates", "decontamination", "packing"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert documents / 2 < packed.select("doc_id").distinct().count() < documents
