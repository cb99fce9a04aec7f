"""Job tests on small input tables with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from stintwise.plans import comparison, deliveries, drift, evaluation, leakage, tracking
from tests.made_up import START_TIME, make_lap, write_tables

GATES = (
    "preregistered evaluation_ok leakage_ok folds_ok gain_ok pr_ok latency_ok".split()
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job and returns its sorted rows with floats rounded.

    Input tables persist across calls within a test.
    """

    def run_job(job, **tables) -> list[tuple]:
        rows = job(spark, write_tables(tmp_path, **tables)).collect()
        return sorted(
            tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows
        )

    return run_job


def score(
    run_name: str, lap_id: int, y_true: int, y_score: float, fold=0, race="A"
) -> dict:
    record = {
        "id": lap_id,
        "run_name": run_name,
        "fold_idx": fold,
        "race": race,
        "race_year": 2024,
    }
    return record | {"y_true": y_true, "y_score": y_score}


def make_run_record(
    run_id: int, name: str, tags: dict, metrics: list[tuple], tolerance=None
) -> dict:
    return {
        "run_id": run_id,
        "study_id": 1,
        "run_name": name,
        "started_at": START_TIME + timedelta(hours=run_id),
        "metric_abs_tolerance": tolerance,
        "run_tags": list(tags.items()),
        "run_params": [("depth", str(run_id)), ("note", None)],
        "run_metrics": metrics,
    }


def test_each_challenger_gate_fails_independently(result):
    # With one positive and one negative lap, the correct ranking has ROC AUC 1 and average
    # precision 1; the reversed ranking has 0 and 0.5.
    positive_scores = {"base": 0.1, "good": 0.9, "tainted": 0.9, "longer": 0.9}
    scores = [
        score(run, n, n, p if n else 0.5)
        for run, p in positive_scores.items()
        for n in (0, 1)
    ]
    scores += [score("longer", 2 + n, n, n, fold=1) for n in (0, 1)]
    runs = [
        {"run_name": run, "started_at": START_TIME, "predict_ms_per_1k_rows": 5.0}
        | {"promotion_evaluation_valid": str(run != "tainted").lower()}
        for run in positive_scores
    ]
    boundary_policy = {
        "challenger": "good",
        "incumbent": "base",
        "registered_at": START_TIME - timedelta(seconds=1),
        "roc_auc_mpe": 1.0,
        "pr_auc_tolerance": -0.5,
        "latency_budget_ms": 5.0,
        "leakage_audit_passed": True,
    }
    overrides = [
        {"registered_at": START_TIME},
        {"challenger": "tainted"},
        {"leakage_audit_passed": None},
        {"challenger": "longer"},
        {"roc_auc_mpe": 1.01},
        {"pr_auc_tolerance": -0.51},
        {"latency_budget_ms": 4.9},
        {"latency_budget_ms": None},
    ]
    policies = [
        boundary_policy | override | {"policy_id": i}
        for i, override in enumerate(overrides)
    ]
    tables = {
        "model_scores": scores,
        "outside_runs": runs,
        "challenger_policies": policies,
    }
    assert [row[3:] for row in result(comparison.challenger_gate, **tables)] == [
        (
            1,
            1.0,
            0.5,
            *(gate_idx != i for gate_idx in range(len(GATES))),
            i == len(GATES),
        )
        for i in range(len(overrides))
    ]


def test_oof_coverage_distinguishes_duplicate_missing_holdout_and_unknown_laps(result):
    laps = [make_lap(1), make_lap(2), make_lap(3), make_lap(4, race_year=2025)]
    scores = [
        score("boost_main", lap_id, 0, 0.5, fold=lap_id % 2) for lap_id in (1, 2, 3, 3)
    ]
    scores += [score("sloppy", lap_id, 0, 0.5) for lap_id in (1, 2, 4, 9)]
    scores += [score("sloppy", 2, 0, 0.5, fold=10), score("sloppy", 3, 0, math.nan)]
    assert result(
        comparison.oof_coverage_audit, laps_train=laps, model_scores=scores
    ) == [
        ("boost_main", 3, 3, 0, 0, 0, 0, "0,1", True, True),
        ("sloppy", 3, 1, 1, 1, 1, 1, "0,10", False, False),
    ]


def test_group_overlap_audit_flags_both_folds_sharing_an_event(result):
    fold_race_pairs = [(0, "A"), (0, "B"), (1, "B"), (2, "b")]
    scores = [score("run", i, 0, 0.5, *pair) for i, pair in enumerate(fold_race_pairs)]
    assert result(comparison.fold_group_overlap_audit, model_scores=scores) == [
        ("run", 0, 2, 1, "B|2024", False),
        ("run", 1, 1, 1, "B|2024", False),
        ("run", 2, 1, 0, "", True),
    ]


def test_error_overlap_compares_runs_on_shared_laps(result):
    # The scaled deviations from the mean are (-1, -1, 1, 1) and (-1, 3, -1, -1), so the
    # correlation is -4 / sqrt(4 * 12).
    scores = [score("a", i, 1, p) for i, p in enumerate([0.1, 0.1, 0.5, 0.5, 0.0])]
    scores += [score("b", i, 1, p) for i, p in enumerate([0.2, 0.6, 0.2, 0.2])]
    scores.append(score("b", 0, 1, 0.9, fold=3))
    overlap = result(comparison.run_error_overlap, model_scores=scores)
    assert overlap == [("a", "b", 4, 1, 1, 2, -0.5774)]


def test_critical_group_auc_gives_ties_half_credit(result):
    scores = [
        score("new", i, *pair) for i, pair in enumerate([(1, 0.7), (0, 0.7), (0, 0.1)])
    ]
    scores += [score("old", i, *pair) for i, pair in enumerate([(1, 0.9), (0, 0.2)])]
    policy = {"policy_id": 1, "challenger": "new", "incumbent": "old"}
    policies = [policy | {"critical_groups": ["A|2024", "A|2024", None, "a|2024"]}]
    assert result(
        comparison.critical_group_deltas,
        model_scores=scores,
        challenger_policies=policies,
    ) == [(1, "A|2024", 3, 2, 0.75, 1.0, -0.25), (1, "a|2024", 0, 0, None, None, None)]


def test_ks_drift_computes_statistic_and_p_value(result):
    # At 2 the empirical CDFs are 3/4 and 0, so z^2 = 3/4 and p = 2 (e^-1.5 - e^-6 + e^-13.5 ...).
    train = [make_lap(i, tyre_life=age) for i, age in enumerate([1, 2, 2, 4, math.inf])]
    test = [make_lap(i, tyre_life=age) for i, age in enumerate([3, 5, None])]
    rows = result(drift.train_test_ks_drift, laps_train=train, laps_test=test)
    assert ("tyre_life", 4, 2, 0.75, 0.4413) in rows and (
        "stint",
        5,
        3,
        0.0,
        1.0,
    ) in rows


def test_column_types_are_compared_only_when_names_match(result):
    csv_contents = [
        "id,x,PitNextLap\n1,2,0\nshort",
        "x,id\n2.5,1",
        "id,x\n1,2",
        "id,y\nDNF,",
    ]
    files = [
        {"file_id": i, "delivery_id": i // 2, "file_text": text}
        | {"file_name": "test.csv" if i % 2 else "train.csv"}
        for i, text in enumerate(csv_contents)
    ]
    assert result(deliveries.csv_column_consistency, csv_files=files) == [
        (0, "x", "kind_differs", "warning", "integer", "decimal"),
        (1, "x", "only_train", "error", "integer", None),
        (1, "y", "only_test", "error", None, "empty"),
    ]


def test_rejected_line_is_counted_under_first_validation_error(result):
    # These lines are deliberately corrupted.
    csv_contents = {
        "train.csv": "id,Stint,PitNextLap\n1,1,0\n2,DNF,0\n,DNF,0\n3,DNF",
        "test.csv": "id,Stint\n,1",
        "sample_submission.csv": "id,PitNextLap",
    }
    files = [
        {"file_id": i, "delivery_id": 7, "file_name": name, "file_text": text}
        for i, (name, text) in enumerate(csv_contents.items())
    ]
    assert result(deliveries.csv_rejection_summary, csv_files=files) == [
        ("test", "missing id", 1, 1, 7),
        ("train", "invalid stint", 2, 1, 7),
        ("train", "wrong number of fields", 1, 1, 7),
    ]


def test_calibration_bins_are_right_closed(result):
    label_score_pairs = [(0, -0.2), (1, 0.1), (1, 0.3), (0, 0.31), (1, 1.4)]
    scores = [score("run", i, *pair) for i, pair in enumerate(label_score_pairs)]
    assert [
        row[1:] for row in result(evaluation.calibration_bins, model_scores=2 * scores)
    ] == [
        (1, 2, 0.05, 0.5),
        (3, 1, 0.3, 1.0),
        (4, 1, 0.31, 0.0),
        (10, 1, 1.0, 1.0),
    ]


def test_sequence_audits_with_duplicate_lap_number(result):
    rows = [(1, 3, 0, 1), (2, 1, 1, 0), (2, None, 0, 0), (4, 0, 1, 1)]
    columns = ("lap_number", "stint", "pit_stop", "pit_next_lap")
    laps = [
        make_lap(i, **dict(zip(columns, row, strict=True)))
        for i, row in enumerate(rows)
    ]
    laps.append(make_lap(9, driver="B2"))
    gaps = result(leakage.lap_gap_audit, laps_train=laps, laps_test=laps[:1])
    assert gaps == [(gap, 1, 1, 0.3333) for gap in (0, 1, 2)]
    assert result(leakage.monotonicity_audit)[1] == ("stint", 2, 1, 0.5, 1, 2.0)
    assert result(leakage.sequence_uniqueness_audit)[0][2:] == (5, 2, 4, "A1", 1, 1)
    assert [row[1:] for row in result(leakage.label_timing_audit)] == [
        (0, 5, 5, 1, 1, 2, 0.4),
        (1, 5, 1, 1, 0, 0, 1.0),
        (2, 5, 2, 0, 0, 2, 0.0),
    ]


def test_tracking_audits_on_submitted_run_records(result):
    auc_metric = "cv_roc_auc_mean"
    tuning_tags = {"stage": "tuning", "model_family": "boosted"}
    records = [
        make_run_record(
            1,
            "raw",
            {"stage": "features", "feature_set": "raw"},
            [(auc_metric, 0.75)],
            0.01,
        ),
        make_run_record(
            2,
            "raw",
            {"stage": "features", "feature_set": "raw"},
            [(auc_metric, 0.5)],
            0.9,
        ),
        make_run_record(
            3, "full", {"stage": "features", "feature_set": "full"}, [(auc_metric, 0.5)]
        ),
        make_run_record(
            4,
            "deep",
            tuning_tags,
            [(auc_metric, 0.9), (auc_metric, 0.7), ("holdout_roc_auc", None)],
        ),
        make_run_record(
            5, "flat", tuning_tags, [(auc_metric, 0.8), ("holdout_roc_auc", 0.8)]
        ),
    ]
    leaderboard = result(tracking.run_log_leaderboard, run_records=2 * records)
    assert leaderboard == [(1, "boosted", 2, 5, "flat", 0.8, "depth=5", 1, True)]
    assert [row[4:] for row in result(tracking.logged_ablation_deltas)] == [
        (2, 0.25, "adopt"),
        (2, 0.0, "reference"),
        (2, 0.0, "discard"),
    ]
    assert result(tracking.rerun_reproducibility) == [
        (2, 1, "raw", 1, 1, 0.25, 0.01, False)
    ]
    assert result(tracking.holdout_reuse_audit) == [(1, 5, 2, 4, 1, False)]
