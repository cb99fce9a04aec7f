import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stintwise.llm import quality
from stintwise.llm.quality import (
    SubwordModel,
    TrainingConfig,
    score_quality,
    train_classifier,
)
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    sort_null_safe,
    create_documents_df,
    create_df,
    edge_case_documents,
    generate_prose,
)

FAST_TRAINING = TrainingConfig(bucket_bits=14, rounds=2, shard_steps=40)
LABEL_SCHEMA = "doc_id long, quality int"


def make_example_text(seed: int) -> str:
    """Return clean prose for odd seeds and deliberately corrupted prose for even seeds."""
    text = generate_prose(seed, 40)
    return text if seed % 2 else text.replace(" ", "$$ ")


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, [make_example_text(doc_id) for doc_id in range(120)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    return create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(120)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels) -> SubwordModel:
    return train_classifier(docs, labels, training=FAST_TRAINING)


def test_model_averaged_across_shards_classifies_unseen_texts(model):
    predicted = [
        model.probabilities(make_example_text(seed)).argmax()
        for seed in range(500, 600)
    ]
    assert predicted == [0, 1] * 50


def test_probabilities_match_softmax_of_mean_embedding_logits(model):
    bucket_ids = np.concatenate(
        list(quality.subword_buckets(make_example_text(7), len(model.embeddings)))
    )
    exp_logits = np.exp(
        model.embeddings[bucket_ids].mean(axis=0) @ model.output + model.bias
    )
    assert model.probabilities(make_example_text(7)) == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-3
    )


def test_long_text_is_not_truncated(model):
    prefix = generate_prose(1, 5000)
    assert (
        model.probabilities(prefix)[1]
        > 0.5
        > model.probabilities(prefix + make_example_text(2) * 2000)[1]
    )


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels, model
):
    invalid_labels_df = create_df(
        spark, [(1, None), (None, 1), (2, 7), (999, 0)], LABEL_SCHEMA
    )
    retrained_model = train_classifier(
        docs.union(docs).repartition(3).withColumn("label", lit("clash")),
        labels.union(labels).union(invalid_labels_df),
        training=FAST_TRAINING,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_respects_max_examples(docs, labels, monkeypatch):
    counts = []
    monkeypatch.setattr(
        quality,
        "_train_round",
        lambda examples_df, *_: counts.append(examples_df.count()),
    )
    train_classifier(docs, labels, training=TrainingConfig(max_examples=25, rounds=1))
    assert counts == [25]


def test_scores_and_filters_edge_case_rows(spark, model):
    docs_df = create_df(spark, edge_case_documents(), DOCUMENT_SCHEMA).withColumn(
        "score", lit("clash")
    )
    expected_scores = [
        (*row, float(model.probabilities(row[1] or "")[1]))
        for row in edge_case_documents()
    ]
    assert sort_null_safe(score_quality(docs_df, model).collect()) == sort_null_safe(
        (*row, int(row[2] >= 0.3)) for row in expected_scores
    )
    retained_rows = quality.drop_low_quality(docs_df, model).collect()
    assert sort_null_safe(retained_rows) == sort_null_safe(
        (*row[:2], "clash") for row in expected_scores if row[2] >= 0.3
    )


def test_scores_invalid_utf8_text(spark, model):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    score = score_quality(invalid_utf8_df, model).select("score").first().score
    assert score == model.probabilities("a\ufffdb")[1]


def test_empty_training_set_yields_uniform_probabilities(spark, labels):
    empty_df = create_documents_df(spark, [])
    untrained_model = train_classifier(empty_df, labels, training=FAST_TRAINING)
    assert untrained_model.probabilities("any text")[1] == 0.5
    assert score_quality(empty_df, untrained_model).isEmpty()


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = SubwordModel.load(spark, str(tmp_path / "model"))
    assert list(loaded_model.probabilities(make_example_text(3))) == list(
        model.probabilities(make_example_text(3))
    )
