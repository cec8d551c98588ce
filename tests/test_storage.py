from types import SimpleNamespace

import pytest

from millrace import storage
from millrace.session import settings
from tests.support import write_text_file


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    for name in ("draft", "target"):
        write_text_file(tmp_path / name, name, "")
    with pytest.raises(FileExistsError):
        storage.move_into_place(spark, f"{tmp_path}/draft", f"{tmp_path}/target")
    assert storage.children(spark, f"{tmp_path}/target") == ["target"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "rows"
        )


def test_settings_are_restored_after_error(spark):
    original_conf = dict(spark.conf.getAll)
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise KeyError
    assert dict(spark.conf.getAll) == original_conf
