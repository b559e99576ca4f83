import pytest
from hypothesis import settings

from tideway.llm.pii.examples import generate_synthetic_examples
from tideway.llm.pii.model import SpanModel

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def span_model(spark):
    return SpanModel.fit(generate_synthetic_examples(spark))
