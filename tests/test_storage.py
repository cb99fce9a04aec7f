import hashlib
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from stintwise.errors import DataCheckError, MissingInputError, WriteConflictError
from stintwise.operators.frames import collect_distinct_values
from stintwise.plain_sql import load_job_sql
from stintwise.plans.study import Study, run_tags
from stintwise.plans.tracking import append_run_log
from stintwise.sources import csv_folder, files, lap_table, scratch
from stintwise.sources import workspace as storage
from stintwise.sources.run_log import RunEntry, RunLog
from stintwise.sources.tables import read_table
from tests.helpers import run_sql, settings
from tests.made_up import create_df, make_lap

TABLE_SCHEMA = "id int, value string"


@pytest.fixture
def workspace(spark, tmp_path):
    return storage.Workspace.open(spark, tmp_path)


def test_failed_write_leaves_previous_version_readable(spark, workspace):
    def fail_check(df):
        raise DataCheckError("refused")

    table = workspace.table("numbers")
    with pytest.raises(DataCheckError):
        table.replace(spark.range(9), check=fail_check)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(DataCheckError):
        table.replace(spark.range(9), check=fail_check)
    assert table.read().count() == 2


def test_table_can_be_overwritten_from_its_own_data(spark, workspace):
    table = workspace.table("numbers")
    previous_df = table.replace(spark.range(5))
    table.replace(table.read().filter("id > 9"))
    assert (previous_df.count(), table.read().count(), table.read().columns) == (
        5,
        0,
        ["id"],
    )


def test_upserts_keep_latest_row_across_compaction(spark, workspace, monkeypatch):
    monkeypatch.setattr(storage, "MAX_INCREMENTS", 3)
    table = workspace.table("laps", key=["id"])
    expected = {}
    for step in range(6):
        updates = {step % 2: f"step {step}", 10 + step: None}
        table.add(create_df(spark, list(updates.items()), TABLE_SCHEMA))
        expected |= updates
        assert sorted(workspace.table("laps").read().collect()) == sorted(
            expected.items()
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3


def test_compaction_preserves_in_flight_append(spark, workspace, monkeypatch):
    monkeypatch.setattr(storage, "MAX_INCREMENTS", 2)
    table = workspace.table("numbers")
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_appends(writer, path):
        monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
        original_write(writer, path)
        for i in range(3):
            table.add(spark.range(i, i + 1))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_appends)
    table.add(spark.range(3, 4))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_lap_changing_race_is_not_duplicated_across_index_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(lap_table, "MAX_INCREMENTS", 2)
    table = lap_table.LapTable.open(workspace, "laps")
    table.update(create_df(spark, [make_lap(i) for i in range(20)]))
    for step in range(4):
        table.update(create_df(spark, [make_lap(1, race=f"Race {step}")]))
    table.update(create_df(spark, [make_lap(i, race="Last") for i in range(20)]))
    assert sorted(table.read().select("id", "race").collect()) == [
        (i, "Last") for i in range(20)
    ]
    assert max(map(len, table.newest().details["index"].values())) <= 2


def test_stale_update_raises_write_conflict(spark, workspace):
    table = lap_table.LapTable.open(workspace, "laps")
    stale_df = create_df(spark, [make_lap(1)])

    def commit_concurrent_update(existing_df):
        table.update(create_df(spark, [make_lap(2)]))
        return stale_df

    with pytest.raises(WriteConflictError):
        table.update(stale_df, commit_concurrent_update)
    assert [row.id for row in table.read().collect()] == [2]


def test_hashes_oversized_file_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_folder, "MAX_HASHED_BYTES", 5)
    contents = [b"id", b"id\n" * 50_000]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    fingerprints_df = csv_folder.file_fingerprints(spark, str(tmp_path)).select(
        "n_bytes", "sha256"
    )
    assert dict(fingerprints_df.collect()) == {
        len(data): hashlib.sha256(data).hexdigest() for data in contents
    }


def test_distinct_value_limit_is_configurable(spark):
    with settings(spark, {"spark.stintwise.maxDistinctValues": 3}):
        assert collect_distinct_values(spark.range(3), "id") == [0, 1, 2]
        with pytest.raises(DataCheckError, match="maxDistinctValues"):
            collect_distinct_values(spark.range(4), "id")


def test_frozen_holdout_year_ignores_later_config_change(spark, odd_dir):
    study = Study.with_holdout(spark, odd_dir)
    with settings(spark, {"spark.stintwise.holdoutYear": 2023}):
        assert collect_distinct_values(study.development_laps(), "race_year") == [
            2022,
            2023,
            2024,
        ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="laps_test"):
        read_table(spark, str(tmp_path), "laps_test")


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch():
        scoped_table = scratch.ScratchTable(spark)
        scoped_table.add(before_df)
    after_df = scratch.materialize(before_df)
    assert not files.exists(spark, scoped_table.path)
    assert before_df.count() == after_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_app_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_log_accepts_only_runs_with_all_required_tags(workspace):
    run_log = RunLog(workspace.table("run_log"))
    tags = run_tags("baseline", "prior")
    first_run = run_log.log(
        [RunEntry("a", tags, {"depth": 3}, {"auc": 0.5, "gap": None})]
    ).first()
    assert (first_run.params, first_run.metrics) == (
        {"depth": "3"},
        {"auc": 0.5, "gap": None},
    )
    with pytest.raises(DataCheckError, match="seed"):
        run_log.log([RunEntry("b", tags), RunEntry("c", {"stage": "final"})])
    second_run = run_log.log([RunEntry("a", tags)]).first()
    assert first_run.run_id != second_run.run_id and run_log.read().collect() == [
        first_run,
        second_run,
    ]


def test_append_run_log_is_idempotent_and_keeps_latest_values(
    spark, odd_dir, workspace
):
    for _ in range(2):
        decisions_df = append_run_log(spark, odd_dir, workspace.path)
    accepted_ids = {row.run_id for row in decisions_df.filter("accepted").collect()}
    expected = {
        str(run["run_id"]): {
            tag["k"]: tag["v"] for tag in run["run_tags"] if tag and tag["k"]
        }
        for run in run_sql(odd_dir, load_job_sql("logged_runs"))
        if run["run_id"] in accepted_ids
    }
    logged_df = (
        Study.open(spark, odd_dir, workspace.path)
        .run_log.read()
        .select("run_id", "tags")
    )
    assert logged_df.count() == len(expected) and dict(logged_df.collect()) == expected
    assert (
        workspace.table("rejected_runs").read().count()
        == decisions_df.count() - len(accepted_ids)
        > 0
    )
