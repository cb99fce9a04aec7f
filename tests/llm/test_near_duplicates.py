import numpy as np
import pytest
from pyspark.sql.functions import lit
from stintwise.llm.dart_minhash import minhash_signature
from stintwise.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.helpers import settings
from tests.llm.brute_force import near_duplicate_roots
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST_CONF,
    sort_null_safe,
    create_documents_df,
    apply_random_edits,
    create_df,
    edge_case_documents,
    generate_prose,
)


def make_near_threshold_texts() -> list[str]:
    """Return groups of related texts with similarities above and below the threshold."""
    original = generate_prose(1, 200)
    shared_prefix = generate_prose(2, 60)
    edit_chain = [generate_prose(3, 200)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    # The shared prefix causes LSH bucket collisions, but each text matches only the other in its pair.
    paired_texts = [
        f"{shared_prefix} {generate_prose(100 + i, 10)} end{variant}"
        for i in range(40)
        for variant in (0, 1)
    ]
    boundary_words = generate_prose(4, 104).split()
    return [
        *(apply_random_edits(original, i, i % 8) for i in range(120)),
        *edit_chain,
        *paired_texts,
        *(f"{shared_prefix} {generate_prose(200 + i, 10 + i)}" for i in range(30)),
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:84], boundary_words[21:])
        ),
        original.upper().replace(" ", "\n "),
        *("la " * count for count in (100, 110, 300)),
    ]


def expected_clusters(ids: list[int], texts: list[str]) -> list[tuple]:
    roots = near_duplicate_roots(texts)
    return [
        (ids[i], ids[root], roots.count(root), i == root)
        for i, root in enumerate(roots)
    ]


@pytest.mark.parametrize("n_elements", [1, 30, 3000])
def test_signature_agreement_estimates_weighted_jaccard_similarity(n_elements):
    rng = np.random.default_rng(n_elements)
    z_scores = []
    for _ in range(60):
        elements = rng.integers(0, 2**64, n_elements, np.uint64)
        weights_a, weights_b = rng.uniform(0.3, 9, (2, n_elements))
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        agreement = np.mean(
            minhash_signature(elements, weights_a, 192)
            == minhash_signature(elements, weights_b, 192)
        )
        z_scores.append(
            (agreement - similarity) / (similarity * (1 - similarity) / 192) ** 0.5
        )
    assert abs(np.mean(z_scores)) < 0.4 and 0.7 < np.std(z_scores) < 1.3


@pytest.mark.parametrize(
    ("match", "limits"),
    [
        (NearDuplicateConfig(), {}),
        (
            NearDuplicateConfig(bands=8, band_rows=1, block_bytes=40_000),
            NO_BROADCAST_CONF,
        ),
    ],
    ids=["defaults", "huge buckets in small blocks"],
)
def test_clusters_match_brute_force(spark, match, limits):
    texts = make_near_threshold_texts()
    with settings(spark, limits):
        clusters = group_near_duplicates(
            create_documents_df(spark, texts), match=match
        ).collect()
    assert sorted(clusters) == expected_clusters(list(range(len(texts))), texts)


def test_keeps_one_full_row_per_cluster_for_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        (95, apply_random_edits(generate_prose(1, 60_000), 1, 500)),
        (96, generate_prose(4, 30)),
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"kept": lit("own"), "handle": lit(1)}
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    roots = set(near_duplicate_roots([text for _, text in sorted_rows]))
    expected = [(*sorted_rows[root], "own", 1) for root in roots]
    assert sort_null_safe(drop_near_duplicates(docs_df).collect()) == sort_null_safe(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()
