"""Save and load fitted pipelines."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stintwise.errors import DataCheckError
from stintwise.functions.numbers import is_true
from stintwise.models.ensembles import enable_batch_scoring
from stintwise.models.families import with_score
from stintwise.operators.frames import content_checksum
from stintwise.session import max_unbinned_laps
from stintwise.sources import files
from stintwise.sources.run_log import RunLog
from stintwise.sources.scratch import materialize
from stintwise.sources.workspace import VersionedFolder

logger = logging.getLogger(__name__)

RELATIVE_TOLERANCE = 1e-10


class SavedModel(NamedTuple):
    """A pipeline loaded from storage, with its metadata.

    ``version`` is unique to each save. ``scores_digest`` is a checksum of the model's scores on the
    ``n_laps`` training laps, and is unchanged when the same model is refitted.
    """

    version: str
    pipeline: PipelineModel
    family: str
    settings: dict
    artifact: files.Artifact
    n_laps: int
    scores_digest: str


def _load_pipeline(spark: SparkSession, path: str, n_laps: float) -> PipelineModel:
    """Load a pipeline, enabling batch scoring if it was trained on a large dataset.

    Such a model is expected to score large datasets as well.
    """
    pipeline = PipelineModel.load(path)
    if n_laps > max_unbinned_laps(spark):
        enable_batch_scoring(spark, pipeline.stages[-1])
    return pipeline


def save_model(
    folder: VersionedFolder,
    model: PipelineModel,
    family: str,
    settings: dict,
    laps: DataFrame,
) -> DataFrame:
    """Save a model and verify that the reloaded copy reproduces its scores on ``laps``.

    Returns the laps with ``score_before`` and ``score_after``. On any mismatch, raises
    :class:`DataCheckError` and the previously saved version remains current.
    """
    metadata: dict = {}
    with folder.new_version(
        family=family, settings=settings, measured=metadata
    ) as path:
        model.save(path)
        reloaded_model = _load_pipeline(folder.spark, path, laps.count())
        scored_df = materialize(
            with_score(
                reloaded_model, with_score(model, laps, "score_before"), "score_after"
            )
        )
        before = col("score_before")
        after = col("score_after")
        scores_match = before.between(0, 1) & (
            F.abs(after - before) <= RELATIVE_TOLERANCE * before
        )
        if mismatches := scored_df.filter(~is_true(scores_match)).take(1):
            raise DataCheckError(f"the loaded model predicts differently: {mismatches}")
        artifact = files.compute_fingerprint(folder.spark, path)
        digest = content_checksum(scored_df.select("id", "score_after"))
        metadata.update(
            artifact._asdict(), n_laps=scored_df.count(), scores_digest=digest
        )
    logger.info("saved a model of %d bytes at %s", artifact.n_bytes, path)
    return scored_df


def load_model(folder: VersionedFolder) -> SavedModel:
    """Load the latest saved model. Raises if there is none."""
    version, path, details = folder.newest()
    metadata = details["measured"]
    return SavedModel(
        version,
        _load_pipeline(folder.spark, path, metadata["n_laps"]),
        details["family"],
        details["settings"],
        files.Artifact(path, metadata["n_bytes"], metadata["sha256"]),
        metadata["n_laps"],
        metadata["scores_digest"],
    )


def load_logged_model(run_log: RunLog, run_id: str) -> PipelineModel:
    """Load a logged run's model artifact. Raises if the run has none or its files have changed."""
    path = run_log.intact_artifact(run_id, "model").path
    run_df = run_log.read().filter(col("run_id") == run_id)
    n_laps = run_df.select(col("metrics")["model_rows"]).first()[0]
    return _load_pipeline(run_df.sparkSession, path, n_laps or 0)
