"""Leaderboards on built candidate rows, and feature-role specs."""

from __future__ import annotations

import datetime

import pytest

from tablewise.operators.features import FeatureSpec
from tablewise.sources.census import CENSUS_COLUMNS, LABEL, NUMERIC_COLUMNS

SCHEMA = (
    "training_job_name string, tuning_job_name string, objective_metric string, objective_type string, "
    "final_objective_value double, training_job_status string, creation_time timestamp_ntz, "
    "candidate_definition string"
)
T = datetime.datetime(2026, 1, 1)


def job(name, search_name, kind, value, status="Completed"):
    return (name, search_name, "validation:metric", kind, value, status, T, f"definition of {name}")


def test_census_spec_roles_and_exclusion():
    spec = FeatureSpec.from_columns(CENSUS_COLUMNS, LABEL, NUMERIC_COLUMNS)
    kept = spec.exclude("fnlwgt", "education-num", "relationship")
    assert kept.features[:7] == ["workclass", "education", "marital-status", "occupation", "race", "sex",
                                 "native-country"]
    assert kept.features[7:] == ["age", "capital-gain", "capital-loss", "hours-per-week"]
    with pytest.raises(ValueError):
        spec.exclude("no-such-column")
