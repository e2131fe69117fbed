import math
from dataclasses import replace

import numpy as np
import pytest
from nudgeworks.errors import MissingModelError
from nudgeworks.operators.trees import Node, TreeEnsemble
from nudgeworks.schemas import CLUSTER, FEATURES, MODEL_INPUTS
from nudgeworks.sources.models import RunStore
from nudgeworks.sources.tables import load
from tests.support import (
    at,
    data_dir,
    pairwise_auc,
)


def best_single_feature_auc(pdf, feature_cols, label_col):
    return max(
        0.5 + abs(pairwise_auc(pdf[feature], pdf[label_col]) - 0.5)
        for feature in feature_cols
    )


def test_run_store_retains_history_and_loads_only_completed_runs(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with pytest.raises(MissingModelError):
        store.load()
    models = [TreeEnsemble(margin, [[Node(leaf=0.5)]]) for margin in (1.0, 2.0, 3.0)]
    first_run_id = store.save(models[0], {"started_at": at("2024-01-01")})
    second_run_id = store.save(models[1], {"started_at": at("2024-01-02")})
    with pytest.raises(TypeError):
        store.save(models[2], {"started_at": "fails after the trees are written"})
    assert store.load() == (second_run_id, models[1])
    assert store.load(first_run_id) == (first_run_id, models[0])
    with pytest.raises(
        MissingModelError, match="no finished run with the id 'unknown'"
    ):
        store.load("unknown")
