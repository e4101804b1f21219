import pytest

from lockstep.llm.tally import BLOCK_BYTES_CONF
from lockstep.workspace import settings


@pytest.fixture
def in_many_blocks(spark, at_scale):
    """Partition even a small corpus into many blocks and buckets, and force salted joins."""
    with settings(spark, {BLOCK_BYTES_CONF: "4000"}):
        yield
