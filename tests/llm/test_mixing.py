import math
from collections import Counter
from itertools import cycle

import pytest

from funnelmill.llm import queries
from funnelmill.llm.mixing import document_sizes, apply_mixture, plan_mixture
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    are_input_columns_preserved,
    read,
    with_conflicting_columns,
)


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, target in targets.items() if target > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_approximates_its_target_with_whole_documents(spark, corpus):
    docs = read(corpus, "documents")
    docs = {
        doc["doc_id"]: (doc["source"], len((doc["text"] or "").encode().split()))
        for doc in docs
    }
    sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    targets = compute_redistributed_targets(sizes)
    result = queries.source_mixture(spark, corpus)
    rows = collect_sorted_rows(result)
    assert [row[0] for row in rows] == sorted(
        docs
    ) and "Python" not in get_physical_plan(result)
    assert [dtype for _, dtype in result.dtypes][:5] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    for doc_id, size, source_size, target, sampled_words, source in rows:
        assert (source, size) == docs[doc_id] and source_size == sizes[source]
        assert target == pytest.approx(targets[source])
        assert sampled_words in (
            size * math.floor(target / source_size),
            size * math.ceil(target / source_size),
        )
        sampled_sizes[source] += sampled_words
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            size for doc_source, size in docs.values() if doc_source == source
        )


def test_fractional_rate_sets_extra_copy_probability_and_sampling_is_deterministic(
    spark, either_route
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id % 3 = 0, NULL, 'web') AS source"
    )
    weights = create_df(
        spark, [(None, 3.0), ("web", 1.0)], "source string, weight double"
    )
    plan = plan_mixture(
        document_sizes(docs), weights, total_share=1.0, max_rate=5, trials=1
    )
    assert collect_sorted_rows(plan.select("source", "rate")) == [
        (None, 2.25),
        ("web", 0.375),
    ]
    copy_counts = apply_mixture(docs, plan).groupBy("source", "doc_id").count()
    histogram = collect_sorted_rows(
        copy_counts.groupBy("source", "count").agg({"*": "count"})
    )
    assert [row[:2] for row in histogram] == [(None, 2), (None, 3), ("web", 1)]
    assert [row[2] for row in histogram] == pytest.approx([7500, 2500, 7500], abs=250)
    assert collect_sorted_rows(
        apply_mixture(docs.repartition(3), plan)
    ) == collect_sorted_rows(apply_mixture(docs, plan))


@pytest.mark.parametrize("doc_id", ["bigint(NULL)", "7L"])
def test_source_meets_target_with_null_or_duplicate_ids(spark, doc_id):
    docs = spark.range(10_000).selectExpr(
        f"{doc_id} AS doc_id", "concat('word', id) AS text", "'web' AS source"
    )
    weights = create_df(spark, [("web", 1.0)], "source string, weight double")
    plan = plan_mixture(document_sizes(docs), weights, total_share=1.5, max_rate=2)
    assert apply_mixture(docs, plan).count() == pytest.approx(15_000, rel=0.01)


def test_excludes_unweighted_or_empty_sources_and_respects_max_rate(spark):
    rows = [
        (1, "a b", "full"),
        (1, "a b", "full"),
        (None, "c", "full"),
        (2, None, "empty"),
        (3, "d " * 99, "other"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, source string")
    )
    weights = create_df(
        spark, [("full", 1), ("empty", 1), ("absent", 1)], "source string, weight int"
    )
    mixed = apply_mixture(
        docs, plan_mixture(document_sizes(docs), weights, total_share=1.5, max_rate=2)
    )
    assert collect_sorted_rows(mixed.groupBy("doc_id").count()) == [(None, 2), (1, 4)]
    assert mixed.columns == docs.columns and are_input_columns_preserved(mixed)


def test_duplicate_rows_are_counted_separately(spark, tmp_path):
    rows = [(1, "a b", "small")] * 2 + [(2, "c " * 40, "vast")]
    create_df(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_sorted_rows(queries.source_mixture(spark, str(tmp_path)))[:2]
        == [(1, 2, 4, 8, 4, "small")] * 2
    )
