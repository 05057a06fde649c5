from types import SimpleNamespace

import pytest

from citeflow import session


def test_shared_folder_and_work_paths(spark):
    base = session.shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a = session.work_path(spark, "x", unique=True)
    b = session.work_path(spark, "x", unique=True)
    assert a != b and a.startswith(base) and b.startswith(base)
    assert session.work_path(spark, "x") == session.work_path(spark, "x")
    session.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_recommended_settings_cover_adaptive_execution_and_state():
    conf = session.RECOMMENDED_CONF
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.ui.enabled"] == "false"
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]


def test_intermediate_tables_stay_until_they_are_removed(spark):
    kept = session.work_path(spark, "kept", unique=True)
    spark.range(3).write.parquet(kept)
    step = session.materialise(spark.range(5), "numbers")
    folder = step.inputFiles()[0].rsplit("/", 1)[0]
    assert step.count() == 5 and session.is_folder(spark, folder)
    session.remove_steps(spark)
    assert not session.is_folder(spark, folder)
    assert spark.read.parquet(kept).count() == 3
    session.remove_steps(spark)
    assert session.materialise(spark.range(2), "numbers").count() == 2


@pytest.mark.parametrize(
    ("master", "warehouse", "accepted"),
    [
        ("local[2]", "file:/data/warehouse", True),
        ("yarn", "hdfs:///warehouse", True),
        ("yarn", "file:/data/warehouse", False),
        ("spark://host:7077", "/data/warehouse", False),
    ],
)
def test_a_cluster_needs_a_shared_folder(master, warehouse, accepted):
    settings = {"spark.sql.warehouse.dir": warehouse}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    made_up = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)
    if accepted:
        assert session.shared_dir(made_up) == warehouse
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.shared_dir(made_up)
