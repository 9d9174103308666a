from types import SimpleNamespace

import pytest

from marginbook.functions.lineage import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from marginbook.sources.warehouse import Warehouse


def test_temporary_warehouses_get_unique_paths_under_checkpoint_dir(spark):
    first_path, second_path = (Warehouse(spark).folder.location for _ in range(2))
    assert first_path != second_path and get_checkpoint_dir(spark) in first_path


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=context, conf={CHECKPOINT_DIR_KEY: "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
