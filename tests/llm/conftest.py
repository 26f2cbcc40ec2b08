import pytest

from tests.support import NO_BROADCAST_CONF, new_session_with_conf


@pytest.fixture(scope="session")
def spark_in_small_batches(spark):
    """Return a session with broadcasting disabled and Arrow batches small enough that every group spans several."""
    return new_session_with_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
