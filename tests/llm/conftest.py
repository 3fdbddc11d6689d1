import pytest

from hazecast.llm.staging import BROADCAST_BYTES_CONF_KEY
from tests.support import session_setting


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so every join uses the plan for large tables."""
    with (
        session_setting(spark, BROADCAST_BYTES_CONF_KEY, "-1"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans
