import pytest

from swipewatch.session import (
    materialize,
    new_scratch_dir,
    materialize_to_parquet,
    temporary_work_dir,
)
from swipewatch.sources.files import FileSystemClient


def test_cleanup_removes_only_work_dir_and_preserves_materialized_data(spark):
    unrelated_path = new_scratch_dir(spark)
    FileSystemClient(spark).write_text(unrelated_path, "kept")
    with temporary_work_dir(spark) as work_dir:
        result_df = materialize(
            materialize_to_parquet(spark.range(3), f"{work_dir}/numbers")
        )
    assert not FileSystemClient(spark).exists(work_dir)
    assert FileSystemClient(spark).read_text(unrelated_path) == "kept"
    assert sorted(result_df.collect()) == [(0,), (1,), (2,)]


def test_work_dir_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), temporary_work_dir(spark) as work_dir:
        FileSystemClient(spark).write_text(f"{work_dir}/part", "half done")
        raise InterruptedError
    assert not FileSystemClient(spark).exists(work_dir)
