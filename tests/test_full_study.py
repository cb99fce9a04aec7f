"""End-to-end tests for a study on dirty data, interrupted once, and jobs that use its saved model."""

import pandas as pd
import pytest

from stintwise.errors import MissingInputError
from stintwise.plans import explanations
from stintwise.plans.study import Study
from stintwise.streaming.live_laps import stream_score_laps
from tests.made_up import make_dirty_tables, write_tables


@pytest.mark.parametrize(
    "job",
    [
        explanations.permutation_importance,
        explanations.shapley_attributions,
        explanations.shapley_local_examples,
        stream_score_laps,
    ],
)
def test_job_raises_when_saved_model_is_missing(spark, odd_dir, tmp_path, job):
    with pytest.raises(MissingInputError, match="no model is saved"):
        job(spark, odd_dir, str(tmp_path))
