from types import SimpleNamespace
from unittest.mock import MagicMock

from surveyspark import session


def _session(checkpoint_dir=None, setting=None):
    state = {"dir": checkpoint_dir}
    sc = MagicMock()
    sc.getCheckpointDir.side_effect = lambda: state["dir"]
    sc.setCheckpointDir.side_effect = lambda path: state.update(dir=path)
    sc.getConf().get.side_effect = lambda key, default: setting
    qualified = sc._jvm.org.apache.hadoop.fs.Path.return_value.getFileSystem.return_value.makeQualified
    qualified.return_value.toString.return_value = "hdfs://cluster/tmp/surveyspark-1"
    return SimpleNamespace(sparkContext=sc)


def test_named_checkpoint_folder_is_used():
    assert session.checkpoint_root(_session(checkpoint_dir="hdfs://a/b/")) == "hdfs://a/b"
    assert session.checkpoint_root(_session(setting="s3://a/b")) == "s3://a/b"


def test_unset_folder_falls_back_to_the_default_file_system():
    assert session.checkpoint_root(_session()).startswith("hdfs://cluster/tmp/")


def test_save_table_keeps_rows_and_types(spark):
    df = spark.createDataFrame([(1, None), (2, "b")], "id bigint, name string")
    saved = session.save_table(df, "test")
    assert saved.schema == df.schema
    assert sorted(map(tuple, saved.collect())) == [(1, None), (2, "b")]
    assert session.save_table(df.where("id > 5"), "test").count() == 0
