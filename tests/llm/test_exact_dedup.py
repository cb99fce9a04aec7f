import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from stintwise.llm.exact_dedup import (
    MAX_DEPTH,
    drop_exact_duplicates,
    find_indexed_duplicates,
    group_exact_duplicates,
    split_buckets,
)
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    sort_null_safe,
    create_documents_df,
    create_df,
    edge_case_documents,
    generate_prose,
)

CASE_VARIANTS = [
    "Same Text",
    "same text",
    "SAME TEXT",
    "same  text",
    "École",
    "école",
    "éCOLE",
]
HOT_KEY_TEXT = generate_prose(5, 400)
ROWS = [
    *edge_case_documents(),
    *enumerate(CASE_VARIANTS, 100),
    *(
        (1000 + i, generate_prose(i, 300) if i % 3 else HOT_KEY_TEXT)
        for i in range(600)
    ),
    *[(1597, HOT_KEY_TEXT), (1597, HOT_KEY_TEXT), (None, HOT_KEY_TEXT)],
]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups: dict[bytes, list] = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = []
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("key_bits", [64, 3])
def test_groups_are_exact_despite_hash_collisions(spark, key_bits):
    docs_df = create_df(spark, ROWS, DOCUMENT_SCHEMA).withColumn("kept", lit("clash"))
    groups_df = group_exact_duplicates(docs_df, key_bits=key_bits)
    assert sort_null_safe(groups_df.collect()) == sort_null_safe(
        reference_duplicate_groups(ROWS)
    )


def test_persisted_index_covers_key_space_pages_hot_key_and_supports_lookups(
    spark, tmp_path
):
    group_exact_duplicates(
        create_df(spark, ROWS, DOCUMENT_SCHEMA), index_dir=str(tmp_path)
    )
    directory = spark.read.parquet(str(tmp_path / "directory")).toPandas()
    assert sorted(directory.slot) == list(range(2 ** directory.depth.max()))
    slots_per_bucket = directory.groupby("bucket").slot.transform("size")
    assert (slots_per_bucket == 2 ** (directory.depth.max() - directory.depth)).all()
    page_sizes_df = (
        spark.read.parquet(str(tmp_path / "buckets")).groupBy("bucket", "page").count()
    )
    assert page_sizes_df.agg(F.max("count")).first()[0] < 40

    new_docs_df = create_documents_df(
        spark, ["sAME tEXT", HOT_KEY_TEXT, "never seen", None]
    )
    matches = find_indexed_duplicates(new_docs_df, str(tmp_path)).collect()
    assert sorted(matches) == [(0, 102), (1, 1597), (2, None), (3, 1)]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicates_with_same_id_are_split_across_pages(spark, tmp_path, doc_id):
    rows = [
        *((100 + i, generate_prose(i, 300)) for i in range(100)),
        *[(doc_id, HOT_KEY_TEXT)] * 320,
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(16)
    groups_df = group_exact_duplicates(docs_df, index_dir=str(tmp_path))
    assert sort_null_safe(groups_df.collect()) == sort_null_safe(
        reference_duplicate_groups(rows)
    )
    page_sizes_df = (
        spark.read.parquet(str(tmp_path / "buckets")).groupBy("bucket", "page").count()
    )
    assert page_sizes_df.agg(F.max("count")).first()[0] < 100


def test_tie_break_between_case_variants_is_independent_of_partitioning(spark):
    docs_df = create_df(
        spark,
        [(1, text) for text in (HOT_KEY_TEXT, HOT_KEY_TEXT.capitalize())] * 8,
        DOCUMENT_SCHEMA,
    )
    (first,), (second,) = (
        drop_exact_duplicates(docs_df.repartition(n)).collect() for n in (1, 16)
    )
    assert first == second


def test_bulk_bucket_split_matches_incremental_insertion(spark):
    keys = random.Random(3).sample(range(2**MAX_DEPTH), 200)
    buckets: dict[tuple[int, int], list[int]] = {(0, 0): []}

    def insert(key: int) -> None:
        prefix, depth = next(
            bucket for bucket in buckets if key >> MAX_DEPTH - bucket[1] == bucket[0]
        )
        buckets[prefix, depth].append(key)
        if len(buckets[prefix, depth]) > 5:
            buckets.update({(2 * prefix + bit, depth + 1): [] for bit in (0, 1)})
            for moved_key in buckets.pop((prefix, depth)):
                insert(moved_key)

    for key in keys:
        insert(key)
    slot_loads_df = create_df(spark, [(key, 1) for key in keys], "slot long, load long")
    expected = [(*bucket, len(bucket_keys)) for bucket, bucket_keys in buckets.items()]
    assert sort_null_safe(
        split_buckets(slot_loads_df, 5, MAX_DEPTH).collect()
    ) == sort_null_safe(expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    conflicting_columns = {name: lit(name) for name in ("id", "key", "kept", "a.b")}
    docs_df = create_df(spark, ROWS, DOCUMENT_SCHEMA).withColumns(conflicting_columns)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    result = deduplicated_df.collect()
    assert sort_null_safe(row[:1] for row in result) == sort_null_safe(
        r[:1] for r in reference_duplicate_groups(ROWS) if r[3]
    )
    assert all(
        row[:2] in ROWS and row[2:] == tuple(conflicting_columns) for row in result
    )


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).isEmpty()
