"""Tests for training jobs with production settings (hundreds of trees) on the stored payments."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from riskframe.models.bundle import find_bundle
from riskframe.models.scoring import score_requests
from riskframe.models.selection import prepare_training_payments
from riskframe.queries import exploration
from riskframe.sources.tables import read_table
from tests.helpers import collect_sorted_rows

MIN_PRECISION = 0.5


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job], ids=[job.__name__])


@pytest.fixture(scope="module")
def started_jobs(request, spark, tables):
    """Run the selected jobs concurrently, because a fit on so few rows spends most of its time waiting for tasks."""
    module_tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    jobs = [test.callspec.params["job"] for test in module_tests]
    with ThreadPoolExecutor(len(jobs)) as pool:
        yield {job: pool.submit(job, spark, tables) for job in jobs}


@pytest.fixture
def result(started_jobs, job):
    return started_jobs[job].result()


@pytest.fixture(scope="module")
def known_answers(spark, tables):
    requests_df = read_table(spark, tables, "scoring_requests").distinct()
    reference_bundle = find_bundle(
        read_table(spark, tables, "model_bundles"), "Challenger"
    )
    return collect_sorted_rows(
        score_requests(requests_df, reference_bundle),
        "request_id",
        "array_size(instances)",
        "probabilities",
    )


def mean_scores_by_class(predictions, reference_predictions):
    """Return the mean scores of instances the reference model confidently classifies as fraud and as legitimate."""
    assert [row[:2] for row in predictions] == [
        row[:2] for row in reference_predictions
    ]
    scores, reference_scores = (
        np.concatenate([row[2] for row in rows if row[2]])
        for rows in (predictions, reference_predictions)
    )
    return scores[reference_scores > 0.9].mean(), scores[reference_scores < 0.1].mean()


@pytest.fixture(scope="module")
def n_usable(spark, tables):
    return prepare_training_payments(read_table(spark, tables, "transactions")).count()


def explore_tiny_tables(spark, tables):
    return exploration.exploration_report(spark, str(Path(tables).with_name("sf0.001")))


@parametrize_job(explore_tiny_tables)
def test_exploration_report_includes_all_sections(result):
    assert len(set(collect_sorted_rows(result, "section"))) == 8
