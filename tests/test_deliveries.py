import hashlib
from collections import Counter

import pytest

from stintwise.errors import DataCheckError, MissingInputError
from stintwise.plans.deliveries import import_csv_folder, ingest_csv_laps
from stintwise.sources.csv_folder import read_csv_folder
from stintwise.sources.tables import read_table
from stintwise.sources.workspace import Workspace

# Synthetic CSV delivery for these tests.
FILES = {
    "train.csv": 'Race,id,LapTime (s),Note,PitNextLap\n"A ""B"", C",1,90.5,x,1.0\nD ,2,NaN,,0\n',
    "test.csv": "id,Race\n3,E\n",
    "sample_submission.csv": "id,PitNextLap\n3,0.5\n",
}


def write_csv_folder(folder, files: dict[str, str | None]) -> str:
    for name, text in files.items():
        if text is not None:
            (folder / name).write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def ingested_twice(spark, odd_dir, tmp_path_factory) -> Workspace:
    workspace = Workspace.open(spark, tmp_path_factory.mktemp("ingest"))
    for _ in range(2):
        ingest_csv_laps(spark, odd_dir, workspace.path)
    return workspace


def test_ingest_accepts_only_valid_lines_and_preserves_strings(ingested_twice):
    lines = ingested_twice.table("ingested_lines").read()
    accepted_df = lines.filter(
        "outcome = 'accepted' AND side = 'train' AND delivery_id = 0"
    )
    columns = [
        "row_no",
        "id",
        "race",
        "race_year",
        "lap_time_s",
        "pit_next_lap",
        "driver",
    ]
    assert sorted(accepted_df.select(*columns).collect()) == [
        (1, 1, 'Birch "Night", Race', 2022, 90.5, 1, None),
        (2, 2, " padded ", 2023, 1000.0, None, None),
        (3, 3, None, 0, 0.0, 0, None),
        (4, 4, 'x"y"z', 7, 0.015, 1, None),
        (5, 1, "again", 2022, 90.0, 1, None),
    ]


def test_every_line_is_either_loaded_or_rejected_exactly_once(ingested_twice):
    line_counts = Counter(
        (row.delivery_id, f"{row.side}.csv")
        for row in ingested_twice.table("ingested_lines").read().collect()
    )
    manifest = ingested_twice.table("delivery_manifest").read()
    valid_files = manifest.filter(
        "delivery_status = 'ok' AND file_name IN ('train.csv', 'test.csv')"
    )
    assert line_counts == Counter(
        {(r.delivery_id, r.file_name): r.n_rows for r in valid_files.collect()}
    )


def test_rejected_deliveries_report_the_offending_file(ingested_twice):
    rejected_df = (
        ingested_twice.table("refused_deliveries").read().filter("delivery_id < 8")
    )
    assert sorted(rejected_df.collect()) == [
        (5, "label_leaked", "test.csv"),
        (6, "label_missing", "train.csv"),
        (7, "missing_file", "sample_submission.csv"),
        (7, "missing_file", "train.csv"),
    ]


def test_import_csv_folder_writes_input_tables(spark, tmp_path):
    data_dir = str(tmp_path / "tables")
    report = import_csv_folder(spark, data_dir, write_csv_folder(tmp_path, FILES))
    train_stats = report.filter("table_name = 'laps_train'").first()
    content = FILES["train.csv"].encode()
    assert (train_stats.n_rows, train_stats.n_cols, train_stats.n_bytes) == (
        2,
        4,
        len(content),
    )
    assert train_stats.sha256 == hashlib.sha256(content).hexdigest()
    laps = read_table(spark, data_dir, "laps_train")
    assert sorted(laps.collect()) == [(1, 'A "B", C', 90.5, 1), (2, "D ", None, 0)]
    assert read_table(spark, data_dir, "submission_template").collect() == [(3, 0.5)]


@pytest.mark.parametrize(
    ("changes", "error", "message"),
    [
        ({"test.csv": None}, MissingInputError, "lacks test.csv"),
        (
            {"train.csv": FILES["test.csv"]},
            DataCheckError,
            "absent from the training table",
        ),
        ({"test.csv": FILES["train.csv"]}, DataCheckError, "present in the test table"),
        ({"train.csv": "id,PitNextLap\n1,0.5\n"}, Exception, "invalid PitNextLap"),
    ],
)
def test_read_csv_folder_rejects_invalid_input(
    spark, tmp_path, changes, error, message
):
    with pytest.raises(error, match=message):
        read_csv_folder(spark, write_csv_folder(tmp_path, FILES | changes))[
            "train"
        ].collect()
