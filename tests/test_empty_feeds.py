"""Every non-model job runs when the three activity feeds are empty."""

import os

import pyarrow.parquet as pq
import pytest

from starling.plans.catalog import jobs
from tests.conftest import data_dir

FEEDS = ("enrolments", "reviews", "ledger")
MODEL_JOBS = {
    "standardize_features", "student_clustering", "cluster_profile", "pass_prediction", "pass_accuracy",
    "feature_importance", "score_what_if_students",
}


@pytest.fixture(scope="module")
def empty_feeds_dir(tmp_path_factory):
    source = data_dir("sf0.001")
    target = str(tmp_path_factory.mktemp("empty-feeds"))
    for name in os.listdir(source):
        table = pq.read_table(os.path.join(source, name))
        if name.split(".")[0] in FEEDS:
            table = table.slice(0, 0)
        pq.write_table(table, os.path.join(target, name))
    return target


@pytest.mark.parametrize("name", sorted(set(jobs()) - MODEL_JOBS))
def test_job_runs_on_empty_feeds(spark, empty_feeds_dir, name):
    result = jobs()[name](spark, empty_feeds_dir)
    assert result.count() >= 0
