import pytest

from tideway.storage import Storage


@pytest.fixture
def storage(spark, tmp_path):
    return Storage(spark, str(tmp_path))


def test_failed_write_is_not_published(storage, tmp_path):
    target_path = f"{tmp_path}/note"
    with pytest.raises(ZeroDivisionError), storage.publishing(
        target_path
    ) as staging_path:
        storage.write_text(staging_path, "half")
        raise ZeroDivisionError
    assert not storage.exists(target_path)

    with storage.publishing(target_path) as staging_path:
        storage.write_text(staging_path, "whole")
    assert storage.read_text(target_path) == "whole"


def test_publishing_never_overwrites(storage, tmp_path):
    (tmp_path / "note").write_text("first")
    with pytest.raises(FileExistsError), storage.publishing(
        f"{tmp_path}/note"
    ) as staging_path:
        storage.write_text(staging_path, "second")
    assert (tmp_path / "note").read_text() == "first"


def test_storage_removes_only_directories_it_created(storage, tmp_path):
    owned_dir = tmp_path / "own"
    preexisting_dir = tmp_path / "found"
    preexisting_dir.mkdir()
    storage.make_folder(str(owned_dir))
    storage.make_folder(str(preexisting_dir))

    storage.remove(str(owned_dir))
    with pytest.raises(PermissionError):
        storage.remove(str(preexisting_dir))
    assert storage.names(str(tmp_path)) == ["found"]
