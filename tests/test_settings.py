"""Tests for Spark settings scoped to a single step."""

from contextlib import ExitStack

from curvefold.plans.settings import MAX_OPEN_FILES_KEY, recommended
from curvefold.session import SETTINGS


def test_setting_persists_until_last_overlapping_context_exits(plain_spark):
    first_context = ExitStack()
    first_context.enter_context(recommended(plain_spark, MAX_OPEN_FILES_KEY))
    with recommended(plain_spark, MAX_OPEN_FILES_KEY):
        first_context.close()
        assert plain_spark.conf.get(MAX_OPEN_FILES_KEY) == SETTINGS[MAX_OPEN_FILES_KEY]
    assert plain_spark.conf.get(MAX_OPEN_FILES_KEY, None) is None


def test_preserves_user_configured_value(plain_spark):
    plain_spark.conf.set(MAX_OPEN_FILES_KEY, "0")
    with recommended(plain_spark, MAX_OPEN_FILES_KEY):
        assert plain_spark.conf.get(MAX_OPEN_FILES_KEY) == "0"
    assert plain_spark.conf.get(MAX_OPEN_FILES_KEY, None) == "0"
