import pytest

from tideway.sources import schemas


@pytest.fixture
def impressions(new_feed):
    return new_feed(schemas.AD_IMPRESSIONS)


@pytest.fixture
def clicks(new_feed):
    return new_feed(schemas.AD_CLICKS)


@pytest.fixture
def topic(new_feed):
    return new_feed(schemas.TOPIC_MESSAGES)


@pytest.fixture
def lines(new_feed):
    return new_feed(schemas.TEXT_LINES)
