import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import FileStreamSource, get_data_dir, start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def folder(tmp_path):
    """Return the checkpoint and output directory for the job under test."""
    return str(tmp_path / "job")


@pytest.fixture
def new_feed(spark, tmp_path):
    """Return a factory that creates an empty streaming source with a given schema."""
    return lambda schema: FileStreamSource(spark, tmp_path, schema)


@pytest.fixture(scope="session", params=["recorded", "odd"])
def data_dir(request, spark, tmp_path_factory):
    """Return the directory of the smallest recorded dataset or of the edge-case dataset."""
    if request.param == "recorded":
        return get_data_dir("sf0.001")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
