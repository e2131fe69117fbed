"""A small e-commerce dataset with frequent edge cases. All data is synthetic.

Columns have low cardinality, so ties, nulls, zero prices, shared sessions and events exactly on a
boundary all occur many times. One hot session holds a third of the events.
"""

import datetime
import json
import math
import random

from nudgeworks.schemas import EVENTS, MODEL_INPUTS
from tests.support import at, make_event, make_session

HEADER = ",".join(EVENTS.names)

# Sessions cross midnight and New York's daylight saving gap on 10 March 2024.
_SESSION_STARTS = [
    at("2024-03-08 23:45:00"),
    at("2024-03-10 01:45:00"),
    at("2024-03-11 17:30:00"),
]
_OFFSETS = [0, 1, 899, 900, 901, 1799, 1800, 1801, 2700, 3600, 5400, 86400]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-03-09",
    "2024-02-30 10:00:00 UTC",
    "2024-03-09 24:00:00",
    "2024-03-09 23:59:60",
    "0000-01-01 00:00:00",
    "2024-03-09T10:00:00",
    "2024-03-09 10:00:00.5 UTC",
    "2024-03-09 10:00:00 CET",
    "2024-03-09 10:00:00\n",
    " 2024-03-09 10:00:00",
    "2024-3-9 10:00:00 UTC",
]
_EXPERIMENTS = [
    ("timer", 0.5, 0.25),
    ("timer", 0.1, 0.0),
    ("reviews", 0.5, None),
    ("Timer", 0.3, 2.0),
    *[("price_drop", 0.5, 1.0)] * 3,
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "shop_events": _events(rng),
        "export_lines": _make_export_lines(),
        "stored_features": _make_sessions(rng, flawed=True),
        "training_sessions": _make_sessions(rng, flawed=False),
        "score_requests": _make_requests(rng),
        **_make_models(rng),
        "prediction_log": _make_predictions(rng),
        "experiments": [
            {
                "experiment_id": n,
                "nudge": nudge,
                "treatment_share": share,
                "nudge_cost": cost,
            }
            for n, (nudge, share, cost) in enumerate(_EXPERIMENTS)
        ],
        "exposures": _make_exposures(rng),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_visit(rng):
    """Return a random session ID, a timestamp within the session, and its default user ID."""
    index = rng.randrange(60)
    session_id = (
        "crawler"
        if rng.random() < 1 / 3
        else {0: None, 1: "", 2: "é"}.get(index, f"s{index}")
    )
    timestamp = _SESSION_STARTS[index % 3] + datetime.timedelta(
        seconds=rng.choice(_OFFSETS)
    )
    return session_id, timestamp, None if index % 20 == 19 else index % 20 - 3


def _events(rng):
    event_types = (
        ["view"] * 5
        + ["cart"] * 3
        + ["purchase", "remove_from_cart"] * 2
        + ["View", None]
    )
    rows = []
    for _ in range(700):
        session_id, timestamp, user = _random_visit(rng)
        event_time = (
            f"{timestamp}{rng.choice([' UTC', ''])}"
            if rng.random() < 0.9
            else rng.choice(_INVALID_TIMESTAMPS)
        )
        user = user if rng.random() < 0.85 else rng.choice([None, 1, 2**62])
        product = rng.choice([1, 1, 2, None])
        category = rng.choice(["toys", "toys", "", None])
        price = 0.0 if user == 5 else rng.choice([None, 0.0, -2.0, 7.25, 20.5, 99.0])
        rows.append(
            make_event(
                event_time,
                rng.choice(event_types),
                session_id,
                user,
                product,
                category,
                price,
                rng.randint(8, 14),
            )
        )
    rows.append(make_event(None, "remove_from_cart", "timeless", user=77))
    rows.append(make_event("1969-12-31 23:59:59", "cart", "ancient", user=78))
    return _with_duplicates(rng, rows)


def _make_export_lines():
    def make_line(
        product="1",
        category_id="2",
        brand="b",
        price="1.5",
        user="3",
        event_type="view",
    ):
        event_time = "2024-03-10 02:30:00 UTC"
        return f"{event_time},{event_type},{product},toys,{category_id},{brand},{price},{user},s"

    valid_lines = [
        make_line(),
        make_line(),
        "",
        make_line(
            event_type="purchase", price="1e2", category_id="9223372036854775807"
        ),
        make_line(brand='"a, ""b"" \\"', price='".5"', product="-7"),
        make_line(brand='""', user='""', price=""),
        make_line(brand='""""', event_type=" cart"),
        make_line(brand="größe\\n\t\r🙂 "),
        make_line(brand='"' + 'long, ""text"" ' * 5000 + '"'),
        ",,,,,,,,",
    ]
    invalid_lines = [
        make_line() + ",extra",
        "too,few",
        " ",
        make_line(brand='5" disk'),
        make_line(brand='"open'),
        make_line(brand='"a"b'),
        HEADER,
        make_line(product="1.0", price="free"),
        make_line(category_id="9223372036854775808"),
        *(
            make_line(price=text)
            for text in ("NaN", "1e999", "1d", " 1", '"1,5"', "0x10")
        ),
        make_line(user="٣"),
    ]
    reordered_header = ",".join(f'"{name}"' for name in reversed(EVENTS.names))
    files = {
        "plain.csv": [HEADER, *valid_lines],
        "other order+50% [a=b]: é*.csv.csv": [
            reordered_header,
            "t,4,2.5,,6,toys,5,cart,soon",
        ],
        "_underscore.csv": [HEADER, make_line(user="8")],
        ".dotted.csv": [HEADER, make_line(user="9")],
        "day=2.csv": [HEADER, make_line(user="10")],
        "выгрузка_событий_магазина_апрель.csv": [HEADER, make_line(user="11")],
        "marked.csv": ["\ufeff" + HEADER, make_line(user="12")],
        "marked and quoted.csv": ["\ufeff" + reordered_header],
        "header only.csv": [HEADER, ""],
        "damaged.csv": [HEADER, *valid_lines[:3], *invalid_lines, valid_lines[3]],
        "twice.csv": [HEADER, make_line(), HEADER],
        "renamed.csv": [HEADER.replace("price", "Price"), make_line(), "x"],
        "doubled.csv": [HEADER.replace("brand", "price"), make_line()],
        "wider.csv": [HEADER + ",", make_line() + ",7"],
        "blank first.csv": ["", HEADER, make_line()],
        "broken header.csv": ['"' + HEADER, make_line()],
        "upper.CSV": [HEADER, make_line()],
        "partial.csv.tmp": [HEADER, make_line()],
        "day=1/nested.csv": [HEADER, make_line()],
        "folder.csv/inner.csv": [HEADER, make_line()],
        "../escaped.csv": [HEADER, make_line()],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_sessions(rng, flawed):
    rows = []
    for index in range(90):
        cluster_id = rng.randrange(3)
        row = make_session(
            f"{'new' if flawed else 'old'}{index}",
            user_id=rng.choice([1, rng.randrange(20)]),
            session_depth=rng.choice([0, 1, 2, 5]) + [0, 9, 3][cluster_id],
            session_avg_hesitation_time=rng.choice([0.0, -30.0, 15.5])
            + [90, 40, 0][cluster_id],
            return_visit_frequency=rng.randint(1, 3),
            hist_avg_purchase_price=rng.choice([0.0, rng.uniform(5, 200)]),
            # Constant in the training sessions, at a value that accumulates floating-point error.
            cart_churn_rate=rng.choice([0.0, 1.5]) if flawed else 0.1,
            category_focus_ratio=rng.choice([0.5, 1.0, 1 / 3]),
            relative_price_anchor=rng.choice([0.0, -0.0, rng.random()]),
            is_weekend=rng.random() < 0.3,
            psychographic_cluster=cluster_id,
        )
        rows.append(row)
    invalid_overrides = [
        {"user_session": None},
        {"user_id": None},
        {"is_weekend": None},
        {"cart_churn_rate": math.inf},
        {"relative_price_anchor": -math.inf},
        {"hist_avg_purchase_price": math.nan},
    ]
    return [
        row | override
        for row, override in zip(
            rows, (invalid_overrides if flawed else []) + [{}] * len(rows)
        )
    ]


def _make_requests(rng):
    edge_values = [True, False, "2", "-1.5e1", ".5", 1.5, 2**31, 1e300]
    edge_values += ["true", " 1", "1d", "NaN", "", None, [1], {"value": 1}]
    bodies = [None, "", "null", "[]", "7", "{", "{}", "{'is_weekend': 1}"]
    for _ in range(120):
        fields = {
            name: rng.choice([0, 1, 2.0, 3]) for name in rng.sample(MODEL_INPUTS, 8)
        }
        if rng.random() < 0.5:
            fields[rng.choice([*MODEL_INPUTS, "IS_WEEKEND", "extra"])] = rng.choice(
                edge_values
            )
        bodies.append(json.dumps(fields, indent=rng.choice([None, 2])))
    valid_body = json.dumps(dict.fromkeys(MODEL_INPUTS, 1))
    bodies += [
        f" {valid_body}\n",
        f"{valid_body} x",
        f"{valid_body}]",
        f"{valid_body},{valid_body}",
    ]
    bodies += [f"[{valid_body}]", valid_body[:-1]]
    bodies += [
        f'{valid_body[:-1]}, "is_weekend": {value}}}'
        for value in ("0", "null", '"false"')
    ]
    rows = [
        {"request_id": request_id, "received_at": _random_visit(rng)[1], "body": body}
        for request_id, body in enumerate(bodies)
    ]
    return _with_duplicates(rng, rows)


def _make_models(rng):
    def build_tree(nodes, depth):
        node_idx = len(nodes)
        nodes.append({"leaf": rng.randint(-8, 8) / 16})
        if depth and rng.random() < 0.85:
            split = {
                "feature": rng.choice(MODEL_INPUTS),
                "threshold": rng.choice([0.0, 1.0, 2.0]),
            }
            nodes[node_idx] = split | {
                side: build_tree(nodes, depth - 1) for side in ("below", "above")
            }
        return node_idx

    runs = [
        ("a", 1, "FINISHED"),
        ("b", 2, "FINISHED"),
        ("c", 2, "FINISHED"),
        ("d", 3, "FAILED"),
    ]
    trees = [
        {"run_id": run, "tree_no": n, "nodes": []} for run in "bcd" for n in range(6)
    ]
    for tree in trees:
        build_tree(tree["nodes"], 4)
    records = [
        dict(
            run_id=run,
            started_at=at(f"2024-01-0{day}"),
            run_status=status,
            base_margin=-0.25,
        )
        for run, day, status in runs
    ]
    return {"model_runs": records, "model_trees": trees}


def _make_predictions(rng):
    boundary_probabilities = [0.0, 0.07, 0.29, 0.5, 0.57, 1.0]
    rows = []
    for prediction_id in range(300):
        run = rng.choice("aaabbc")
        probability = rng.choice(
            [None, *boundary_probabilities, rng.random(), rng.random()]
        )
        is_purchased = int(run != "c" and rng.random() < 0.2 + 0.6 * (probability or 0))
        row = {
            "prediction_id": prediction_id,
            "run_id": run,
            "served_at": _random_visit(rng)[1]
            - datetime.timedelta(microseconds=rng.choice([0, 1])),
            "psychographic_cluster": rng.choice([0, 1, 2, -1, None]),
            "purchase_probability": probability,
            "is_purchased": is_purchased if rng.random() < 0.9 else None,
        }
        rows.append(row)
    return _with_duplicates(rng, rows)


def _make_exposures(rng):
    rows = []
    for _ in range(500):
        session_id, timestamp, _ = _random_visit(rng)
        experiment_id = rng.choice([0, 0, 1, 2, 3, 4, 5, 99])
        arm = rng.choice(["control", "treatment"] * 4 + ["Control", None])
        converted = experiment_id != 5 and rng.random() < (
            0.8 if arm == "treatment" else 0.2
        )
        row = {
            "experiment_id": experiment_id,
            "arm": "control" if experiment_id == 4 else arm,
            "converted": converted if rng.random() < 0.9 else None,
            "user_session": session_id,
            "psychographic_cluster": rng.choice([0, 0, 1, 2, 7, None]),
            "exposed_at": timestamp
            + datetime.timedelta(microseconds=rng.choice([0, 0, 1, -1])),
        }
        rows.append(row)
    return _with_duplicates(rng, rows)
