"""Tests for reading Spark session configuration and copying a session without modifying the original."""

import pytest

from tests.helpers import session_setting
from topicloom.session import get_broadcast_threshold, copy_session


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("500", 500), ("10485760b", 10 * 2**20), ("2GB", 2**31)],
)
def test_broadcast_threshold_is_returned_in_bytes(spark, setting, limit):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", setting):
        assert get_broadcast_threshold(spark) == limit


def test_session_copy_inherits_config_and_isolates_overrides(spark):
    aqe_key = "spark.sql.adaptive.enabled"
    partitions_key = "spark.sql.shuffle.partitions"
    with session_setting(spark, partitions_key, "37"):
        copy = copy_session(spark, {aqe_key: "false", "spark.executor.memory": "99g"})
    assert (
        copy.conf.get(partitions_key),
        copy.conf.get(aqe_key),
        spark.conf.get(aqe_key),
    ) == ("37", "false", "true")
