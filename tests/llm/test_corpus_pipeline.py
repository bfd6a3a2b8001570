"""The corpus pipeline from raw documents to a mix, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline

from snapshot_warehouse.llm.queries import table


def test_stages_in_order(spark, monkeypatch):
    tables, seen = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), []

    def watched(stage):
        def run(spark, docs, tables_dir):
            out = stage(spark, docs, tables_dir)
            seen.append(({r[0] for r in docs.select("doc_id").collect()}, docs.columns))
            return out
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    mix = corpus_pipeline.run(spark, tables).collect()
    docs = table(spark, tables, "documents")
    assert len(seen) == 5 and all(columns == docs.columns for _, columns in seen)
    kept = [ids for ids, _ in seen]
    assert all(later <= earlier for earlier, later in zip(kept, kept[1:], strict=False))
    toxic = {r[0] for r in table(spark, tables, "labels").where("toxic = 1").select("doc_id").collect()}
    clean = {r[0] for r in table(spark, tables, "labels").where("toxic = 0").select("doc_id").collect()}
    assert len(kept[1] & toxic) <= 0.1 * len(toxic) and len(kept[1] & clean) >= 0.9 * len(clean & kept[0])
    texts = [r[0] or "" for r in docs.where(docs["doc_id"].isin(sorted(kept[2]))).select("text").collect()]
    assert len(texts) == len(set(texts))
    assert {r["doc_id"] for r in mix} == kept[4] and sum(r["taken"] for r in mix) > 0
