import pytest

from tests.streaming.feed import MessageFileProducer


@pytest.fixture
def feed(spark, tmp_path):
    return MessageFileProducer(spark, tmp_path / "topics")
