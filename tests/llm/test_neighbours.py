import numpy as np
import pytest

from funnelmill.llm import neighbours, queries
from funnelmill.llm.multi_index import Codebooks
from funnelmill.llm.neighbours import build_index, search
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import read, with_conflicting_columns


def create_embeddings_df(spark, vectors, ids=None):
    return create_df(
        spark,
        zip(ids or range(len(vectors)), vectors),
        "vec_id bigint, embedding array<double>",
    )


def compute_recall(rows, vectors, query_ids, k):
    """Return the mean recall@k, asserting that the rows are ranked correctly and have exact scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    recalls = []
    assert {row[0] for row in rows} == set(query_ids)
    for query_id in query_ids:
        scores = dict(zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1)))
        true_top_k = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        _, ranks, retrieved_ids, retrieved_scores = zip(
            *(row for row in rows if row[0] == query_id)
        )
        assert (
            ranks == tuple(range(1, len(true_top_k) + 1))
            and query_id not in retrieved_ids
        )
        assert list(retrieved_ids) == sorted(
            set(retrieved_ids), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        assert retrieved_scores == pytest.approx(
            [scores[vec_id] for vec_id in retrieved_ids], abs=1e-12
        )
        recalls.append(len(set(retrieved_ids) & set(true_top_k)) / len(true_top_k))
    return np.mean(recalls or [1])


def test_traverse_yields_each_cell_once_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(9, 3)), rng.normal(size=(6, 2)))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == distances.ravel().argsort().tolist()


@pytest.mark.parametrize("tables", ["larger_shop_dir", "odd_corpus", "empty_corpus"])
def test_recall_against_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read(folder, "embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    result = queries.multi_index_neighbours(spark, folder)
    assert (
        compute_recall(
            collect_sorted_rows(result),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.95
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert "Broadcast" not in get_physical_plan(result)


def test_clustered_unnormalized_vectors_need_low_search_depth_and_hot_cell_is_split(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(15, 16))[rng.integers(15, size=6000)] + 0.1 * rng.normal(
        size=(6000, 16)
    )
    vectors *= rng.uniform(0.8, 1.2, size=(6000, 1))
    vectors[::3] = vectors[0]
    embeddings = create_embeddings_df(spark, vectors.tolist())
    index = build_index(embeddings, sample_size=2000, max_block_size=400)
    query_vectors = embeddings.where("vec_id % 20 = 0")
    assert (
        max(
            size
            for _, size in collect_sorted_rows(index.entries.groupBy("block").count())
        )
        < 500
    )
    assert (
        compute_recall(
            collect_sorted_rows(search(index, query_vectors, 5)),
            dict(enumerate(vectors)),
            range(0, 6000, 20),
            5,
        )
        >= 0.9
    )
    probes = neighbours._sample_vectors(
        neighbours._filter_valid_embeddings(query_vectors.where("vec_id % 3 > 0")), 64
    )
    assert neighbours._estimate_search_depth(index, probes, 5, 0.8) < 600


def test_pads_short_vectors_and_indexes_duplicate_rows_separately(spark):
    embeddings = with_conflicting_columns(
        create_embeddings_df(
            spark, [[1], [2, 5], [2, 5], [-1, 0, 7], [9]], ids=[0, 1, 1, 2, None]
        )
    )
    result = search(build_index(embeddings), embeddings.where("vec_id = 0"), k=5)
    assert collect_sorted_rows(result) == [(0, 1, 1, 2), (0, 2, 1, 2), (0, 3, 2, -1)]
