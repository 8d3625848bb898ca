"""Shared DataFrame fixtures for the corpus tests."""

import pytest

from curvefold.llm import jobs


@pytest.fixture(scope="session")
def documents(spark, study_dir):
    """Load 1,000 documents in four languages, including duplicates and low-quality text."""
    return jobs.read(spark, study_dir, "documents")


@pytest.fixture(scope="session")
def labels(spark, study_dir):
    return jobs.read(spark, study_dir, "labels")
