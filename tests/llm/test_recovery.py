"""Test that corpus operators with shuffles return the same rows when Spark recomputes lost stages."""

import pytest

from funnelmill.llm import queries
from tests.helpers import (
    assert_same_rows,
    get_path_from_env,
    losing_shuffle_output,
    collect_sorted_rows,
)

SHUFFLE_QUERIES = [
    queries.multi_index_neighbours,
    queries.feistel_shards,
    queries.source_mixture,
    queries.weak_label_quality,
    queries.benchmark_containment,
    queries.suffix_array_dedup,
    queries.simhash_groups,
    queries.huffman_token_store,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, shop_dir, query):
    if query is queries.huffman_token_store:
        get_path_from_env("TOKENIZER_DIR")
    baseline = collect_sorted_rows(query(spark, shop_dir))
    with losing_shuffle_output(spark):
        recovered = collect_sorted_rows(query(spark, shop_dir))
    assert baseline
    assert_same_rows(recovered, baseline)
