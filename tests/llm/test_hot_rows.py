"""Data skew tests: no single task reads every row of a hot key covering a third of the data."""

from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from nudgeworks.llm.sharding import Permutation, assign_shards
from nudgeworks.llm.simhash import drop_near_duplicates
from nudgeworks.llm.toxicity import fit_toxicity
from tests.llm.support import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 24_000


def make_skewed_corpus(spark, hot_id="0", hot_text="'one and the same'"):
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        f"if(id % 3 = 0, {hot_text}, md5(string(id))) AS text",
    )


@contextmanager
def no_task_receiving(spark, row_limit):
    """Assert that the block shuffles data and every task reads fewer than `row_limit` rows of it."""
    sc, scala_sc = spark.sparkContext, spark._jsc.sc()
    first_stage = scala_sc.dagScheduler().nextStageId()
    yield
    scala_sc.listenerBus().waitUntilEmpty()
    as_list = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    records_read = [
        task.taskMetrics().get().shuffleReadMetrics().recordsRead()
        for stage in range(first_stage, scala_sc.dagScheduler().nextStageId())
        for task in as_list(scala_sc.statusStore().taskList(stage, 0, 1000))
    ]
    assert 0 < max(records_read) < row_limit


@pytest.mark.parametrize("hot", [{}, {"hot_id": "NULL", "hot_text": "string(id)"}])
def test_sharding_distributes_hot_key_across_tasks(spark, hot):
    docs = make_skewed_corpus(spark, **hot)
    with no_task_receiving(spark, NUM_ROWS // 3):
        actual = assign_shards(docs, 24).collect()
    sorted_rows = docs.orderBy("doc_id", F.xxhash64("text")).collect()
    positions = Permutation(NUM_ROWS, 42).place_of(np.arange(NUM_ROWS))
    assert Counter(actual) == Counter(
        (*row, pos % 24, pos // 24) for row, pos in zip(sorted_rows, positions)
    )


def test_repeated_rows_are_deduplicated_before_near_duplicate_matching(spark):
    deduplicated_df = drop_near_duplicates(make_skewed_corpus(spark))
    with no_task_receiving(spark, NUM_ROWS // 3):
        ids = sorted(row.doc_id for row in deduplicated_df.collect())
    assert ids == [0, *(n for n in range(NUM_ROWS) if n % 3)]


def test_fit_toxicity_uses_one_text_per_doc_id(spark):
    docs = make_skewed_corpus(spark, hot_text="sha1(string(id))")
    labels = make_df(spark, [(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    with no_task_receiving(spark, NUM_ROWS // 3):
        model = fit_toxicity(docs, labels)
    selected_df = docs.filter("doc_id = 0").orderBy(F.xxhash64("text")).limit(1)
    assert model.landmarks and model == fit_toxicity(
        docs.filter("doc_id > 0").union(selected_df), labels
    )
