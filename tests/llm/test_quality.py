import numpy as np
import pytest

from funnelmill.llm import queries
from funnelmill.llm.quality import classify, drop_low_quality, fit_quality_model
from funnelmill.llm.weak_labels import LabelModel
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    are_input_columns_preserved,
    generate_prose,
    read,
    with_conflicting_columns,
)


def test_em_recovers_accuracies_of_simulated_labeling_functions():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.8, 1, -1)
    votes = np.where(
        rng.random((100_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 5)) < 0.7)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], accuracies, atol=0.03
    )
    is_good = true_labels[:, 0] > 0
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_classifier_matches_held_out_labels(spark, larger_shop_dir):
    predictions = dict(
        collect_sorted_rows(
            queries.weak_label_quality(spark, larger_shop_dir).select("doc_id", "keep")
        )
    )
    labels = read(larger_shop_dir, "labels")
    assert (
        np.mean([predictions[label["doc_id"]] for label in labels if label["quality"]])
        >= 0.99
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if not label["quality"]]
        )
        <= 0.03
    )


def test_every_document_is_scored_and_blank_documents_score_zero(spark, corpus):
    scores = dict(
        collect_sorted_rows(
            queries.weak_label_quality(spark, corpus).select("doc_id", "quality_score")
        )
    )
    docs = read(corpus, "documents")
    assert sorted(scores) == sorted(doc["doc_id"] for doc in docs) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert not any(
        scores[doc["doc_id"]] for doc in docs if not (doc["text"] or "").strip()
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [generate_prose(i, 1 + i % 150) for i in range(299)]
    texts.append(
        generate_prose("in Cyrillic letters", 200).translate(
            {code: code + 0x3CF for code in range(0x61, 0x7B)}
        )
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None, 1, 1] * 100)
    )
    filtered_docs = drop_low_quality(docs, fit_quality_model(docs))
    assert filtered_docs.count() == 300 and are_input_columns_preserved(filtered_docs)


def test_model_fit_on_sample_classifies_unseen_documents_by_full_text(spark):
    def generate_corrupted_text(seed, num_words):
        # Synthetic text, deliberately corrupted for this test.
        return [
            generate_prose(seed, num_words).replace(" ", "$$$ "),
            f"{generate_prose(seed, 1)} " * num_words,
        ][seed % 2]

    texts = [
        generate_corrupted_text(i // 5, 80) if i % 5 == 0 else generate_prose(i, 80)
        for i in range(1000)
    ]
    model = fit_quality_model(create_documents_df(spark, texts), sample_size=400)
    unseen_texts = [
        generate_prose("new", 20_000),
        generate_corrupted_text(1000, 50),
        generate_corrupted_text(1001, 50),
        f"{generate_prose(1, 2000)} {generate_corrupted_text(2, 20_000)}",
    ]
    assert dict(
        collect_sorted_rows(
            classify(create_documents_df(spark, unseen_texts), model).select(
                "doc_id", "keep"
            )
        )
    ) == {
        0: True,
        1: False,
        2: False,
        3: False,
    }
    assert np.allclose(
        fit_quality_model(
            create_documents_df(spark, texts).repartition(3), 400
        ).weights,
        model.weights,
    )
