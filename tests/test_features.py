import pytest
from pyspark.sql.functions import avg

from stintwise.errors import DataCheckError
from stintwise.operators import feature_sets
from stintwise.operators.features import (
    CANDIDATE_FEATURES,
    HISTORY_FEATURES,
    SequenceSpec,
    compute_features,
    with_lap_features,
)
from stintwise.plans import leakage
from tests.made_up import INF, NAN, create_df, make_lap

FIVE_LAPS = [
    make_lap(1, lap_time_s=90.0, tyre_life=1.0),
    make_lap(2, lap_time_s=92.0, tyre_life=2.0),
    make_lap(3, lap_time_s=88.0, tyre_life=3.0),
    make_lap(4, lap_time_s=999.0, tyre_life=1.0, pit_stop=1),
    make_lap(5, lap_time_s=999.0, tyre_life=2.0),
]
EXPECTED_FEATURES = {
    "lap_time_capped": [90, 92, 88, 150, 150],
    "pit_stops_so_far": [0, 0, 0, 1, 1],
    "recomputed_stint": [1, 1, 1, 2, 2],
    "laptime_delta_prev": [None, 2, -4, 62, 0],
    "laptime_roll_mean_3": [None, 90, 91, 90, 110],
    "laps_since_last_pit": [0, 1, 2, 3, 0],
    "laptime_roll_mean_5": [None, 90, 91, 90, 105],
    "pit_stops_rate_last3": [None, 0, 0, 0, 1 / 3],
}


def collect_feature_columns(features) -> dict[str, list]:
    sorted_df = features.orderBy("id").select(*HISTORY_FEATURES, *CANDIDATE_FEATURES)
    return sorted_df.toArrow().to_pydict()


def test_computes_expected_features_for_short_race(spark):
    assert (
        collect_feature_columns(with_lap_features(create_df(spark, FIVE_LAPS)))
        == EXPECTED_FEATURES
    )


def test_features_ignore_duplicates_row_order_future_laps_and_other_sequences(spark):
    extra_laps = [
        make_lap(11, lap_number=2, driver="a1", pit_stop=1),
        make_lap(12, lap_number=2, race_year=2023, pit_stop=1),
        make_lap(13, lap_time_s=1.0, pit_stop=1),
    ]
    features = with_lap_features(create_df(spark, (FIVE_LAPS + extra_laps)[::-1] * 2))
    assert collect_feature_columns(features.filter("id <= 5")) == EXPECTED_FEATURES


def test_rows_with_missing_values_still_count_toward_window_frames(spark):
    laps = [
        make_lap(1, lap_time_s=80.0, tyre_life=9.0, pit_stop=1),
        make_lap(2, lap_time_s=NAN, tyre_life=NAN, pit_stop=None),
        make_lap(3, lap_time_s=INF),
        make_lap(4, lap_time_s=None),
        make_lap(5),
    ]
    features = collect_feature_columns(with_lap_features(create_df(spark, laps)))
    assert features["lap_time_capped"] == [80, None, None, None, 90]
    assert features["laptime_roll_mean_3"] == [None, 80, 80, 80, None]
    assert features["pit_stops_so_far"] == [1, None, 1, 1, 1]
    assert features["recomputed_stint"] == [1] * 5


def test_supports_custom_sequence_columns(spark):
    laps = create_df(spark, FIVE_LAPS).withColumnsRenamed(
        {"driver": "car", "lap_number": "step"}
    )
    features = with_lap_features(laps.drop("race"), SequenceSpec(("car",), "step"))
    assert collect_feature_columns(features) == EXPECTED_FEATURES


def test_error_lists_missing_columns(spark):
    with pytest.raises(DataCheckError, match="race, tyre_life"):
        with_lap_features(create_df(spark, FIVE_LAPS).drop("tyre_life", "race"))


def test_feature_plan_has_one_shuffle_and_prunes_unused_columns(
    spark, small_dir, capsys
):
    laps = spark.read.parquet(f"{small_dir}/laps_train.parquet")
    with_lap_features(laps).select(
        "id", *HISTORY_FEATURES, *CANDIDATE_FEATURES
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "compound" not in plan


def test_leakage_audit_flags_only_the_positive_control(spark, small_dir):
    report = leakage.future_leakage_audit(spark, small_dir)
    assert [row.feature for row in report.filter("leaks").collect()] == [
        "next_lap_time"
    ]


def test_leakage_audit_fails_for_centred_rolling_mean(spark, small_dir, monkeypatch):
    def centred_mean(window):
        return {
            "laptime_roll_mean_3": avg("lap_time_capped").over(
                window.rowsBetween(-1, 1)
            )
        }

    def compute_leaky_features(laps, windows):
        return windows.nearby(compute_features(laps, windows), 1, centred_mean)

    monkeypatch.setattr(leakage, "compute_features", compute_leaky_features)
    with pytest.raises(DataCheckError, match="look ahead: laptime_roll_mean_3"):
        leakage.future_leakage_audit(spark, small_dir)


def test_named_feature_sets():
    sizes = {
        name: len(set(columns)) for name, columns in feature_sets.FEATURE_SETS.items()
    }
    assert sizes == {"raw": 6, "basic": 8, "temporal": 8, "full": 10}
    with pytest.raises(ValueError, match="unknown feature set"):
        feature_sets.feature_set("all")


def test_split_separates_label_from_features(spark):
    laps = create_df(spark, FIVE_LAPS)
    features, labels = feature_sets.split_features_and_label(laps, "raw")
    assert features.columns == ["id", *feature_sets.RAW_FEATURES]
    assert labels.columns == ["id", "pit_next_lap"]
    with pytest.raises(DataCheckError, match="pit_next_lap"):
        feature_sets.split_features_and_label(laps.drop("pit_next_lap"), "raw")
