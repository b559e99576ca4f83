import pytest

from tests.support import collect_sorted_rows, create_session_with_conf
from tideway import session
from tideway.session import (
    materialize,
    get_conf_with_prefix,
    get_shared_dir,
    temporary_settings,
)

ALLOW_CORE_CONFS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    cluster_session = create_session_with_conf(
        spark, ALLOW_CORE_CONFS | {"spark.checkpoint.dir": str(tmp_path)}
    )
    materialized_df = materialize(cluster_session.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda spark: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(
            create_session_with_conf(
                spark, ALLOW_CORE_CONFS | {"spark.checkpoint.dir": ""}
            )
        )


def test_temporary_settings_restores_conf_after_error(spark):
    isolated_session = create_session_with_conf(spark, {"spark.example.kept": "own"})
    overrides = {"spark.example.kept": "other", "spark.example.new": "other"}
    with pytest.raises(ZeroDivisionError), temporary_settings(
        isolated_session, overrides
    ):
        assert get_conf_with_prefix(isolated_session, "spark.example.") == {
            "kept": "other",
            "new": "other",
        }
        raise ZeroDivisionError
    assert get_conf_with_prefix(isolated_session, "spark.example.") == {"kept": "own"}
