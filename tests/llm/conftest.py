import pytest

from ringledger.llm.lookups import MAX_BROADCAST_BYTES_KEY
from ringledger.llm.tokenization import Vocabulary
from ringledger.session import session_settings


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasts and partition coalescing so that tiny tables are processed like large ones."""
    settings = {
        MAX_BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
