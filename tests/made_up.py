"""Synthetic input tables for the tests, including deliberately corrupted CSV text."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stintwise.sources.schemas import LAP_FIELDS, TRAIN_FIELDS

NAN, INF = math.nan, math.inf
START_TIME = datetime(2026, 3, 8, 13, tzinfo=timezone.utc)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "strings": pa.list_(pa.string()),
    "texts": pa.list_(pa.struct({"k": pa.string(), "v": pa.string()})),
    "numbers": pa.list_(pa.struct({"k": pa.string(), "v": pa.float64()})),
}
LAP_SCHEMA = ", ".join(f"{field.name} {field.data_type}" for field in LAP_FIELDS)
TABLE_SCHEMAS = {
    "laps_train": f"{LAP_SCHEMA}, pit_next_lap int",
    "laps_test": LAP_SCHEMA,
    "submission_template": "id bigint, pit_next_lap double",
    "csv_files": "file_id bigint, delivery_id bigint, file_name string, file_text string",
    "lap_feed": (
        f"message_id bigint, received_at timestamp, completed_at timestamp, revision int, {LAP_SCHEMA}"
    ),
    "model_scores": (
        "id bigint, run_name string, fold_idx int, race string, race_year int, y_true int, "
        "y_score double"
    ),
    "outside_runs": (
        "run_name string, model_family string, evaluation_status string, "
        "promotion_evaluation_valid string, started_at timestamp, predict_ms_per_1k_rows double"
    ),
    "challenger_policies": (
        "policy_id bigint, challenger string, incumbent string, registered_at timestamp, "
        "roc_auc_mpe double, pr_auc_tolerance double, critical_groups strings, "
        "latency_budget_ms double, leakage_audit_passed boolean"
    ),
    "run_records": (
        "run_id bigint, study_id bigint, run_name string, started_at timestamp, "
        "metric_abs_tolerance double, run_tags texts, run_params texts, run_metrics numbers"
    ),
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
RACES = [
    "Alder Cup",
    'Birch "Night", Race',
    "alder cup",
    "Cedar|2022",
    "Ａ Ring",
    "\U0001f3c1 Ring",
]
DRIVERS = ["A1", "a1", "B2", "Ａ", "\U0001f3c1"]
RUNS = [
    "boost_main",
    "boost_depthwise",
    "boost_ordered",
    "forest_wide",
    "v1.2/`trial` é",
    "007",
]


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(spark: SparkSession, rows: list, schema: str = "laps_train") -> DataFrame:
    """Create a DataFrame from dicts or tuples; ``schema`` is a table name or a DDL-style string."""
    names = create_arrow_table([], schema).column_names
    rows = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file with the given rows to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, name),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def make_lap(lap_id: int, **overrides) -> dict:
    """Build a lap record with default values; ``lap_number`` defaults to ``lap_id``."""
    defaults = (
        lap_id,
        "A1",
        "SOFT",
        RACES[0],
        2024,
        0,
        lap_id,
        1,
        1,
        5,
        90,
        0,
        0,
        0.5,
        0,
        0,
    )
    return {
        field.name: value for field, value in zip(TRAIN_FIELDS, defaults, strict=True)
    } | overrides


def _maybe_corrupt(rng: random.Random, value, *edge_cases):
    return rng.choice([None, *edge_cases]) if rng.random() < 0.12 else value


def make_dirty_lap(rng: random.Random, lap_id: int) -> dict:
    """Build a lap record with randomly corrupted values.

    About a third of the laps share one sequence key to create skew, and the probability of a
    positive label increases with tyre life.
    """

    def dirty_float(value: float) -> float | None:
        return _maybe_corrupt(rng, float(value), NAN, INF, -INF, 0.0, -0.0)

    sequence_key = {
        "driver": rng.choice(DRIVERS),
        "race": rng.choice(RACES),
        "race_year": rng.randint(2022, 2025),
    }
    if rng.random() < 1 / 3:
        sequence_key = {"driver": "UNKNOWN", "race": RACES[0], "race_year": 2022}
    tyre_life = rng.randint(1, 25)
    return make_lap(
        lap_id,
        **sequence_key,
        compound=_maybe_corrupt(rng, rng.choice(["SOFT", "HARD"]), "soft", "SOFT ", ""),
        pit_stop=_maybe_corrupt(rng, int(rng.random() < 0.15), 2),
        lap_number=rng.randint(1, 12),
        stint=_maybe_corrupt(rng, rng.randint(1, 6)),
        tyre_life=dirty_float(tyre_life),
        track_position=_maybe_corrupt(rng, rng.randint(1, 20)),
        lap_time_s=dirty_float(rng.choice([88.5, 90, 150, 2400, rng.uniform(80, 160)])),
        lap_time_delta=dirty_float(rng.choice([0, 1.5, -1.5, 60])),
        cumulative_degradation=dirty_float(rng.uniform(-1, 9)),
        race_progress=dirty_float(rng.choice([0.33, 0.67, 1, 1.4, rng.random()])),
        position_change=_maybe_corrupt(rng, 0.1, NAN),
        pit_next_lap=_maybe_corrupt(
            rng, int(rng.random() < (tyre_life / 26) ** 3), -1, 2
        ),
    )


def with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with some duplicated and one making up about a third of the result."""
    duplicated_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def make_dirty_feed(rng: random.Random, lap_ids: range) -> list[dict]:
    """Build feed messages with full-row updates, out-of-order arrival and duplicate revisions."""
    return [
        make_dirty_lap(rng, rng.choice(lap_ids))
        | {
            "message_id": message_id,
            "revision": rng.randint(0, 2),
            "received_at": START_TIME + timedelta(hours=rng.randint(0, 900)),
            "completed_at": _maybe_corrupt(
                rng, START_TIME + timedelta(minutes=5 * rng.randint(0, 6))
            ),
        }
        for message_id in range(2 * len(lap_ids))
    ]


def _make_dirty_scores(rng: random.Random, laps: list[dict]) -> list[dict]:
    scores = []
    for run in RUNS:
        for row in rng.sample(laps, len(laps) * 4 // 5) + [make_lap(-7)]:
            label = row["pit_next_lap"]
            fold = RACES.index(row["race"]) % 3
            for fold_idx in {fold, _maybe_corrupt(rng, fold, 0) or 0}:
                score = rng.gauss(0.7 if label == 1 else 0.3, 0.25)
                score = {"forest_wide": round(score, 1), "007": 0.3}.get(run, score)
                scores.append(
                    row
                    | {
                        "run_name": run,
                        "fold_idx": (
                            10 * (label == 1) + fold_idx if run == "007" else fold_idx
                        ),
                        "y_true": label,
                        "y_score": _maybe_corrupt(rng, score, NAN, INF, *[score] * 6),
                    }
                )
    return scores


def _make_dirty_policies(rng: random.Random) -> list[dict]:
    events = [
        None,
        "nowhere",
        *(f"{race}|{year}" for race in RACES for year in (2022, 2023)),
    ]
    return [
        {
            "policy_id": policy_id,
            "challenger": rng.choice([*RUNS, "planned"]),
            "incumbent": _maybe_corrupt(rng, "boost_main", *RUNS) or "retired",
            "registered_at": _maybe_corrupt(
                rng, START_TIME - timedelta(days=1), START_TIME
            ),
            "roc_auc_mpe": _maybe_corrupt(rng, rng.choice([-0.1, 0.01]), NAN, -INF),
            "pr_auc_tolerance": _maybe_corrupt(rng, rng.choice([0.001, 0.2]), NAN, INF),
            "critical_groups": _maybe_corrupt(rng, rng.choices(events, k=4), []),
            "latency_budget_ms": rng.choice([None, NAN, 1.0, 5.0, 9.0]),
            "leakage_audit_passed": _maybe_corrupt(rng, True, False),
        }
        for policy_id in range(60)
    ]


def _make_dirty_run_records(rng: random.Random) -> list[dict]:
    def make_entries(options: dict[str, list]) -> list | None:
        keys = [*options, *rng.sample(list(options), 1)]
        entries = [
            {"k": key, "v": _maybe_corrupt(rng, rng.choice(options[key]))}
            for key in keys
        ]
        entries[0] = _maybe_corrupt(
            rng, entries[0], {"k": None, "v": None}, {"k": "Seed", "v": None}
        )
        return _maybe_corrupt(rng, entries, [], entries[2:])

    tags = {
        "project": ["p"],
        "stage": ["tuning", "features", "features", "Tuning"],
        "model_family": ["boosted", "forest", "logistic"],
        "feature_set": ["raw", "full"],
        "validation": ["folds"],
        "seed": ["1"],
    }
    metric_values = [0.5, 0.75, 0.8125, 0.875, NAN, INF]
    return [
        {
            "run_id": run_id,
            "study_id": rng.choice([0, rng.randint(1, 12), rng.randint(1, 40)]),
            "run_name": rng.choice(["a", "A", "b"]),
            "started_at": START_TIME + timedelta(days=rng.randint(0, 4)),
            "metric_abs_tolerance": _maybe_corrupt(rng, 0.125, NAN, INF),
            "run_tags": make_entries(tags),
            "run_params": make_entries({"depth": ["3", "a=b;c"], "note": [""]}),
            "run_metrics": make_entries(
                {
                    rng.choice(
                        ["holdout_auc", "Holdout_auc", "cv_pr", "cvx", "fit"]
                    ): metric_values,
                    "cv_roc_auc_mean": metric_values,
                }
            ),
        }
        for run_id in range(300)
    ]


CORRUPTED_LINES = [
    '1,"Birch ""Night"", Race",2022,90.5,1',
    "2, padded ,2023,1e3,",
    '3,"",-0,-0.0,0',
    "",
    '"4",x"y"z,"0007",1.5E-2,1',
    "1,again,2022,90,1",
    "id,Race,Year,LapTime (s),PitNextLap",
    ",no id,2022,90,1",
    "5,few,2022",
    "6,many,2022,90,1,",
    "7,x,2022,DNF,1",
    "8,x,2022,1:44.250,1",
    "9,x,2022.0,90,1",
    "10,x,2147483648,90,1",
    "9223372036854775808,x,2022,90,1",
    "11,x,2022,1e999,1",
    "12,x, 2022,90,1",
    "13,x,+2022,90,1",
    "14,x,2022,NaN,1",
    "15,x,2022,.5,1",
    "16,x,٢٠٢٢,90,1",
    " ",
    '17,"cut, off,2022,90,1',
]


def make_dirty_csv_files() -> list[dict]:
    train = "\n".join(["id,Race,Year,LapTime (s),PitNextLap", *CORRUPTED_LINES])
    test = "id,Race,Year,LapTime (s)\n20,x,2024,91\n21,,2024,92\n"
    valid_delivery = {
        "train.csv": train,
        "test.csv": test,
        "sample_submission.csv": "id,PitNextLap\n20,0\n",
    }
    deliveries = [
        valid_delivery,
        valid_delivery
        | {
            "train.csv": "\N{ZERO WIDTH NO-BREAK SPACE}\r\n"
            + train.replace("\n", "\r\n")
        },
        valid_delivery
        | {
            "test.csv": 'Year,"id",Extra,Year,\n2024,30,e,text,\n',
            "notes.txt": "hello",
        },
        valid_delivery | {"test.csv": "id,Race,Year,LapTime (s)"},
        valid_delivery | {"test.csv": "", "sample_submission.csv": "\n\n"},
        valid_delivery | {"test.csv": train},
        valid_delivery | {"train.csv": test},
        {"Train.csv": train, "test.csv": test},
        {"notes.txt": ""},
    ]
    files = [(0, "train.csv", train[:20])]
    files += [
        (i, *file) for i, delivery in enumerate(deliveries) for file in delivery.items()
    ]
    return [
        {
            "file_id": file_id,
            "delivery_id": delivery_id,
            "file_name": name,
            "file_text": text,
        }
        for file_id, (delivery_id, name, text) in enumerate(files)
    ]


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    train = [make_dirty_lap(rng, lap_id) for lap_id in range(600)]
    test = [make_dirty_lap(rng, lap_id) for lap_id in range(590, 800)] + [
        make_lap(800, compound="WET")
    ]
    template = [
        {"id": lap_id, "pit_next_lap": _maybe_corrupt(rng, 0.25, NAN, -0.1, 1.0, 1.5)}
        for lap_id in range(595, 810)
    ]
    external_runs = [
        {
            "run_name": run,
            "model_family": "boosted",
            "evaluation_status": "valid_challenger",
            "promotion_evaluation_valid": "false" if run == "forest_wide" else "true",
            "started_at": None if run == "planned" else START_TIME,
            "predict_ms_per_1k_rows": NAN if run == "boost_ordered" else 5.0,
        }
        for run in [*RUNS[:-1], "planned"]
    ]
    return {
        "laps_train": with_duplicates(rng, train),
        "laps_test": with_duplicates(rng, test),
        "submission_template": with_duplicates(rng, template),
        "csv_files": make_dirty_csv_files(),
        "lap_feed": make_dirty_feed(rng, range(770, 900)),
        "model_scores": with_duplicates(rng, _make_dirty_scores(rng, train[:200])),
        "outside_runs": external_runs,
        "challenger_policies": _make_dirty_policies(rng),
        "run_records": with_duplicates(rng, _make_dirty_run_records(rng)),
    }
