import json
import math
import random

import pytest
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.errors import JobError, MissingModelError
from nudgeworks.jobs.scoring import score_requests
from nudgeworks.operators.requests import get_scorable_requests, validate_requests
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.operators.trees import Node, TreeEnsemble
from nudgeworks.schemas import CLUSTER, MODEL_INPUTS
from tests.support import index_by_key, sorted_rows

VALID_MODEL_INPUTS = dict(zip(MODEL_INPUTS, [12.5, 1.0, 50.0, 0.0, 1.0, 1.0, 0.0, 1]))


def make_score_requests(table, *bodies):
    return table(
        "score_requests",
        [{"request_id": n, "body": body} for n, body in enumerate(bodies)],
    )


def test_validation_reports_all_missing_fields(table):
    body = json.dumps(
        {"session_avg_hesitation_time": 120.5, "return_visit_frequency": 2.0}
    )
    [row] = validate_requests(make_score_requests(table, body)).collect()
    assert (row.accepted, row.bad_fields) == (False, ",".join(MODEL_INPUTS[2:]))
    assert (row.session_avg_hesitation_time, row.body) == (120.5, body)


def test_cluster_values_are_coerced_to_int_or_null(table):
    valid_cases = {
        "1.0": 1,
        '"2"': 2,
        "true": 1,
        "false": 0,
        "1e3": 1000,
        "-2147483648": -(2**31),
    }
    invalid_cases = [
        "1.5",
        "2147483648",
        "1e999",
        "NaN",
        '"NaN"',
        '"true"',
        '" 1"',
        "null",
        "[1]",
        "01",
    ]
    body_prefix = json.dumps(VALID_MODEL_INPUTS)[:-1]
    bodies = [
        f'{body_prefix}, "{CLUSTER}": {value}}}'
        for value in [*valid_cases, *invalid_cases]
    ]
    actual = sorted_rows(
        validate_requests(make_score_requests(table, *bodies)).select(
            "request_id", CLUSTER
        )
    )
    assert [cluster for _, cluster in actual] == [
        *valid_cases.values(),
        *[None] * len(invalid_cases),
    ]


def test_lookup_scoring_matches_tree_traversal(spark):
    rng = random.Random(3)
    feature_names = ["a", "b", "c"]

    def build_tree(nodes, depth):
        node_index = len(nodes)
        nodes.append(Node(leaf=rng.uniform(-0.1, 0.1)))
        if depth:
            children = build_tree(nodes, depth - 1), build_tree(nodes, depth - 1)
            nodes[node_index] = Node(
                rng.choice(feature_names), rng.randint(-20, 20) / 4, *children
            )
        return node_index

    def traverse_tree(tree, row):
        node = tree[0]
        while node.feature:
            node = tree[
                node.below if row[node.feature] < node.threshold else node.above
            ]
        return node.leaf

    # Cover single-leaf trees, more trees than fit in one lookup table, and more leaves than bits in a word.
    trees = [[] for _ in range(300)]
    for tree_index, tree in enumerate(trees):
        build_tree(tree, 13 if tree_index < 3 else tree_index % 4)
    rows = [
        {"n": n} | {name: rng.randint(-22, 22) / 4 for name in feature_names}
        for n in range(700)
    ]
    schema = schemas.build_schema(
        n=schemas.INT, **dict.fromkeys(feature_names, schemas.DOUBLE)
    )
    features_df = create_small_dataframe(spark, rows, schema).coalesce(1)
    actual = sorted_rows(
        features_df.select("n", TreeEnsemble(0.3, trees).probability())
    )
    expected = [
        1 / (1 + math.exp(-0.3 - sum(traverse_tree(tree, row) for tree in trees)))
        for row in rows
    ]
    assert [probability for _, probability in actual] == pytest.approx(
        expected, abs=1e-12
    )


def test_extreme_margins_produce_valid_probabilities(spark):
    model = TreeEnsemble(
        0.0, [[Node("id", 1.0, 1, 2), Node(leaf=-1e6), Node(leaf=1e6)]]
    )
    assert sorted_rows(spark.range(2).select(model.probability())) == [(0.0,), (1.0,)]


def test_cyclic_tree_is_rejected():
    with pytest.raises(JobError, match="circle"):
        TreeEnsemble(0.0, [[Node("a", 1.0, 0, 1), Node(leaf=0.0)]]).probability()


@pytest.fixture
def paths(awkward_dir, tmp_path):
    """Return the scoring job's request, run store, response and quarantine paths."""
    requests_path = f"{awkward_dir}/score_requests.parquet"
    return requests_path, awkward_dir, f"{tmp_path}/answers", f"{tmp_path}/quarantine"


def test_rerun_overwrites_responses_and_quarantine(spark, paths):
    previous_responses = index_by_key(
        score_requests(spark, *paths, run_id="b"), "request_id"
    )
    latest_responses = index_by_key(score_requests(spark, *paths), "request_id")
    assert (
        previous_responses.keys() == latest_responses.keys()
        and previous_responses != latest_responses
    )
    quarantined = index_by_key(
        spark.read.parquet(paths[3]).filter(F.col("bad_fields") != ""), "request_id"
    )
    assert quarantined.keys() == {
        request_id
        for request_id, row in latest_responses.items()
        if not row["accepted"]
    }
    bodies = dict(spark.read.parquet(paths[0]).select("request_id", "body").collect())
    assert all(
        row["body"] == bodies[request_id] for request_id, row in quarantined.items()
    )


@pytest.mark.parametrize(
    "run_id, message",
    [("a", "trees of run a"), ("d", "no finished run"), ("z", "no finished run")],
)
def test_missing_or_incomplete_model_raises_before_writing(
    spark, paths, tmp_path, run_id, message
):
    with pytest.raises(MissingModelError, match=message):
        score_requests(spark, *paths, run_id=run_id)
    assert not list(tmp_path.iterdir())
