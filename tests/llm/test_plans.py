"""Tests that query plans avoid unnecessary text shuffles and recover from lost shuffle output."""

import re
from collections import Counter

import pytest

from nudgeworks.llm.line_templates import drop_template_lines
from nudgeworks.llm.sentence_spans import drop_repeated_spans
from nudgeworks.llm.sharding import assign_shards
from nudgeworks.llm.simhash import drop_near_duplicates
from nudgeworks.llm.tables import load
from nudgeworks.llm.token_counts import count_tokens
from nudgeworks.llm.toxicity import ToxicityModel, drop_toxic
from tests.support import data_dir

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def docs(spark):
    return load(spark, data_dir("sf0.001"), "documents")


def count_column_shuffles(column, df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return sum(
        f"{column}#" in inputs
        for inputs in re.findall(r"\) Exchange\nInput (.*)", plan)
    )


@pytest.mark.parametrize(
    "operator, arguments, shuffles",
    [
        (drop_template_lines, [], 1),
        (drop_repeated_spans, [], 1),
        (drop_near_duplicates, [], 1),
        (assign_shards, [24], 1),
        (count_tokens, [], 0),
        (drop_toxic, [ToxicityModel()], 0),
    ],
)
def test_text_column_is_shuffled_at_most_once(docs, operator, arguments, shuffles):
    assert count_column_shuffles("text", operator(docs, *arguments)) == shuffles


def test_span_dedup_is_deterministic_after_shuffle_output_loss(spark, docs):
    sc = spark._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    deduped_df = drop_repeated_spans(docs.repartition(4, "source")).select(
        "doc_id", "text"
    )
    expected = Counter(deduped_df.collect())
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert len(shuffle_ids) >= 4 and Counter(deduped_df.collect()) == expected
