from unittest.mock import Mock

import pytest

from review_ledger.sources import files
from tests.support import collect_sorted_rows


def shared_folder(spark):
    return files.new_scratch_path(spark, "any").rpartition("/")[0]


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_use_configured_checkpoint_dir():
    assert shared_folder(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(make_session(master))


def test_materialized_table_is_read_from_scratch_dir(spark):
    df = files.materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_scratch_table_is_cleaned_up_on_error(spark):
    with pytest.raises(InterruptedError), files.scratch_table(spark.range(3), "brief"):
        assert files.glob_paths(spark, shared_folder(spark), "brief-*")
        raise InterruptedError
    assert not files.glob_paths(spark, shared_folder(spark), "brief-*")


def test_create_text_file_does_not_overwrite(spark, path):
    files.create_text_file(spark, path, "f\u00efrst")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, path, "second")
    assert files.read_text(spark, path) == "f\u00efrst"
