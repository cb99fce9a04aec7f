"""Tests for reports built from a study's run log, using small models on dirty data."""

import hashlib
import json
from pathlib import Path

import pytest

from stintwise.errors import MissingInputError
from stintwise.models.store import load_logged_model
from stintwise.plans.study import Study, run_tags
from stintwise.sources.run_log import RunEntry
from tests.helpers import FAST_BOOSTED


@pytest.fixture(scope="module")
def study(spark, odd_dir) -> Study:
    study = Study.with_holdout(spark, odd_dir)
    study.save_final_model(FAST_BOOSTED)
    return study


def test_load_logged_model_raises_when_run_has_no_model(study):
    run = study.run_log.log([RunEntry("note", run_tags("baseline", "prior"))]).first()
    with pytest.raises(MissingInputError, match="links no model"):
        load_logged_model(study.run_log, run.run_id)
