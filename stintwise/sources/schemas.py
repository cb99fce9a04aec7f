"""Schemas and column groups for the input tables."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    name: str
    data_type: str
    csv_header: str


# Lap table schema: column name, Spark type, and header in the source CSV files.
TRAIN_FIELDS = (
    Field("id", "bigint", "id"),
    Field("driver", "string", "Driver"),
    Field("compound", "string", "Compound"),
    Field("race", "string", "Race"),
    Field("race_year", "int", "Year"),
    Field("pit_stop", "int", "PitStop"),
    Field("lap_number", "int", "LapNumber"),
    Field("stint", "int", "Stint"),
    Field("tyre_life", "double", "TyreLife"),
    Field("track_position", "int", "Position"),
    Field("lap_time_s", "double", "LapTime (s)"),
    Field("lap_time_delta", "double", "LapTime_Delta"),
    Field("cumulative_degradation", "double", "Cumulative_Degradation"),
    Field("race_progress", "double", "RaceProgress"),
    Field("position_change", "double", "Position_Change"),
    Field("pit_next_lap", "int", "PitNextLap"),
)

# Source files expected in each data delivery.
CSV_FILES = {
    "train": "train.csv",
    "test": "test.csv",
    "submission": "sample_submission.csv",
}

LABEL = "pit_next_lap"
LABEL_HEADER = next(field.csv_header for field in TRAIN_FIELDS if field.name == LABEL)
SUBMISSION_FIELDS = tuple(
    field for field in TRAIN_FIELDS if field.name in ("id", LABEL)
)
LAP_FIELDS = tuple(field for field in TRAIN_FIELDS if field.name != LABEL)
LAP_COLUMNS = tuple(field.name for field in LAP_FIELDS)
NUMERIC_COLUMNS = tuple(
    field.name
    for field in LAP_FIELDS
    if field.data_type != "string" and field.name != "id"
)

# Laps in the same event share weather and incidents, so validation splits are grouped by event.
EVENT_COLUMNS = ("race", "race_year")
# Partition key for lap history: one car in one event.
SEQUENCE_COLUMNS = ("driver", "race", "race_year")

VALIDATION_YEARS = (2024,)
# The season with label drift: far fewer laps are labelled as pit stops than in other seasons.
DRIFT_YEAR = 2023

FEED_SCHEMA = ", ".join(
    [
        "message_id bigint, revision int, received_at timestamp, completed_at timestamp",
        *(f"{field.name} {field.data_type}" for field in LAP_FIELDS),
    ]
)
SCORE_SCHEMA = (
    "id bigint, run_name string, fold_idx int, race string, race_year int, "
    "y_true int, y_score double"
)
