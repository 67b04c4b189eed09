from collections import Counter

import corpus_pipeline
from funnelmill.llm.frames import materialize_compressed
from funnelmill.llm.queries import table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import generate_prose, write_corpus_tables


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, monkeypatch):
    clean = [generate_prose(i, 100) for i in range(150)] + [
        generate_prose("story", 3000)
    ]
    # Synthetic text, deliberately corrupted for this test.
    low_quality = [
        generate_prose(f"junk{i}", 100).replace(" ", "### ") for i in range(20)
    ]
    duplicates = [clean[0], f"{clean[-1]} end"]
    contaminated = [f"{generate_prose('leak', 400)} {generate_prose('passage', 60)}"]
    folder = write_corpus_tables(
        tmp_path, clean + low_quality + duplicates + contaminated
    )
    docs, stage_text_counts = table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, folder, "documents").dtypes
        docs = materialize_compressed(stage(spark, docs, folder))
        stage_text_counts.append(
            Counter(text for (text,) in collect_sorted_rows(docs.select("text")))
        )
    filtered, deduplicated, decontaminated, mixed, sharded = stage_text_counts
    assert [filtered, deduplicated, decontaminated] == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]
    assert (
        set(mixed) <= set(clean) and set(mixed.values()) == {1, 2} and sharded == mixed
    )

    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, f"{folder}/shards"])
    corpus_pipeline.main()
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/shards").select(docs.columns)
    ) == collect_sorted_rows(docs)


def test_shard_slots_are_contiguous(spark, corpus):
    slots = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus).select("slot", "shard")
    )
    assert slots == [divmod(position, 8) for position in range(len(slots))]
