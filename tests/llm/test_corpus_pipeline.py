import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import read_table
from tests.llm.made_up import apply_random_edits, create_df, edge_case_documents

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential, used only for testing.
SECRET = "madeUp-0123"


@pytest.fixture(scope="module")
def outputs(spark, small_dir) -> dict:
    """Return each stage's output for the edge-case rows and the injected test cases (ids from 1000)."""
    high_quality_labels_df = read_table(spark, small_dir, "labels").filter(
        "quality = 1"
    )
    high_quality_docs_df = read_table(spark, small_dir, "documents").join(
        high_quality_labels_df, "doc_id"
    )
    long_docs_df = high_quality_docs_df.filter("n_chars > 1500").sort("doc_id")
    first, second, third = [row.text for row in long_docs_df.take(3)]
    injected_texts = [
        first,
        first.encode().lower().decode(),
        second,
        apply_random_edits(second, 1, 1),
        f"{third} password = {SECRET} {third[:50]}",
        first.replace(" ", "$$$ "),
    ]
    rows = [*edge_case_documents(), *enumerate(injected_texts, 1000), (1002, second)]
    docs_df = create_df(
        spark, [(*row, None, None, None) for row in rows], CORPUS_SCHEMA
    )
    results = {"input": docs_df.withColumns({"score": lit("own"), "kept": lit("own")})}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], small_dir))
    return results


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [1000, 1001, 1002, 1002, 1003, 1004]),
        ("exact_dedup", [1001, 1002, 1003, 1004]),
        ("minhash_near_dedup", [1001, 1002, 1004]),
        ("secret_scan", [1001, 1002, 1004]),
    ],
)
def test_each_stage_drops_expected_rows_and_preserves_columns(outputs, stage, kept):
    assert outputs[stage].dtypes == outputs["input"].dtypes
    rows = (
        outputs[stage]
        .filter("doc_id >= 1000")
        .select("doc_id", "score", "kept")
        .collect()
    )
    assert sorted(rows) == [(doc_id, "own", "own") for doc_id in kept]


def test_secret_scan_masks_secrets_and_updates_n_chars(outputs):
    row = outputs["secret_scan"].filter("doc_id = 1004").first()
    assert "password = [SECRET] " in row.text and row.n_chars == len(row.text)


def test_every_retained_document_is_packed(outputs):
    packed_df = outputs["best_fit_packing"].filter("piece = 0").select("doc_id")
    retained_df = outputs["secret_scan"].select("doc_id")
    assert (
        packed_df.count() == retained_df.count()
        and retained_df.exceptAll(packed_df).isEmpty()
    )
