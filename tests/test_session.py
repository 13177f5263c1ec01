from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from landfall import InvalidSettings
from landfall.session import default_setting
from landfall.workspace import get_shared_root
from tests.helpers import session_settings

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


def test_shared_root_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettings, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(default_setting(spark, OPEN_COST_SETTING, 100))
        with default_setting(spark, OPEN_COST_SETTING, 200):
            assert spark.conf.get(OPEN_COST_SETTING) == "100"
            first_context.close()
            assert spark.conf.get(OPEN_COST_SETTING) == "200"
    assert spark.conf.get(OPEN_COST_SETTING, None) is None


def test_default_setting_does_not_override_explicit_session_setting(spark):
    with session_settings(spark, {OPEN_COST_SETTING: "1m"}):
        with default_setting(spark, OPEN_COST_SETTING, 100):
            assert spark.conf.get(OPEN_COST_SETTING) == "1m"
        assert spark.conf.get(OPEN_COST_SETTING) == "1m"
