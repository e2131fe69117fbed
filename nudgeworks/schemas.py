"""Table schemas and the ordered feature column lists used by the models."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are UTC wall-clock values. Using NTZ keeps the session time zone from shifting them.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by a nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(*field) for field in fields.items())]
    )


EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]

EVENTS = build_schema(
    event_time=STRING,
    event_type=STRING,
    product_id=LONG,
    category_code=STRING,
    category_id=LONG,
    brand=STRING,
    price=DOUBLE,
    user_id=LONG,
    user_session=STRING,
)
DELIVERED_EVENTS = build_schema(*EVENTS, load_date=DATE)
TYPED_EVENTS = build_schema(
    *build_schema(event_time=TIMESTAMP_NTZ, event_date=DATE), *DELIVERED_EVENTS[1:]
)

EXPORT_LINES = build_schema(file_path=STRING, line_no=LONG, line_text=STRING)

SESSION_FEATURES = build_schema(
    user_session=STRING,
    user_id=LONG,
    session_depth=LONG,
    session_avg_hesitation_time=DOUBLE,
    return_visit_frequency=LONG,
    hist_avg_purchase_price=DOUBLE,
    cart_churn_rate=DOUBLE,
    category_focus_ratio=DOUBLE,
    relative_price_anchor=DOUBLE,
    is_weekend=BOOLEAN,
    time_of_day=STRING,
)
SEGMENTED_SESSIONS = build_schema(*SESSION_FEATURES, psychographic_cluster=INT)

CLUSTER = "psychographic_cluster"
PROBABILITY = "purchase_probability"
LABEL = "is_purchased"

# Feature table columns excluded from modelling by default. Jobs can override this list.
NON_FEATURE_COLUMNS = ("user_session", "user_id", "time_of_day")
# The remaining columns of the standard feature table, used for session segmentation.
FEATURES = [
    "session_depth",
    "session_avg_hesitation_time",
    "return_visit_frequency",
    "hist_avg_purchase_price",
    "cart_churn_rate",
    "category_focus_ratio",
    "relative_price_anchor",
    "is_weekend",
]
# Propensity model inputs. The label derives from session depth, so exclude depth to avoid leakage.
MODEL_INPUTS = [*FEATURES[1:], CLUSTER]

SCORE_REQUESTS = build_schema(request_id=LONG, received_at=TIMESTAMP_NTZ, body=STRING)

MODEL_RUNS = build_schema(
    run_id=STRING,
    started_at=TIMESTAMP_NTZ,
    run_status=STRING,
    learning_rate=DOUBLE,
    max_depth=INT,
    n_estimators=INT,
    base_margin=DOUBLE,
    seed=INT,
    min_leaf_rows=INT,
    label=STRING,
    train_rows=LONG,
    test_rows=LONG,
    test_roc_auc=DOUBLE,
    test_precision=DOUBLE,
    test_recall=DOUBLE,
    test_accuracy=DOUBLE,
    experiment_name=STRING,
    inputs=ArrayType(STRING),
    max_fit_rows=LONG,
    fit_rows=LONG,
    # Set only for challenger runs. The champion is evaluated on the same test set.
    champion_run_id=STRING,
    champion_roc_auc=DOUBLE,
    champion_precision=DOUBLE,
    champion_recall=DOUBLE,
    champion_accuracy=DOUBLE,
    promoted=BOOLEAN,
)
METRICS = ["roc_auc", "precision", "recall", "accuracy"]
MODEL_METRICS = build_schema(
    run_id=STRING, measured_at=TIMESTAMP_NTZ, **dict.fromkeys(METRICS, DOUBLE)
)
TREE_NODE = build_schema(
    feature=STRING, threshold=DOUBLE, below=INT, above=INT, leaf=DOUBLE
)
MODEL_TREES = build_schema(run_id=STRING, tree_no=INT, nodes=ArrayType(TREE_NODE))

PREDICTION_LOG = build_schema(
    prediction_id=LONG,
    run_id=STRING,
    served_at=TIMESTAMP_NTZ,
    psychographic_cluster=INT,
    purchase_probability=DOUBLE,
    is_purchased=INT,
)

EXPERIMENTS = build_schema(
    experiment_id=LONG,
    title=STRING,
    nudge=STRING,
    treatment_share=DOUBLE,
    nudge_cost=DOUBLE,
)
EXPOSURES = build_schema(
    experiment_id=LONG,
    arm=STRING,
    converted=BOOLEAN,
    user_session=STRING,
    psychographic_cluster=INT,
    exposed_at=TIMESTAMP_NTZ,
)

# Schemas of the tables in a data directory, each stored as `<name>.parquet`.
TABLES = {
    "shop_events": DELIVERED_EVENTS,
    "export_lines": EXPORT_LINES,
    "stored_features": SESSION_FEATURES,
    "training_sessions": SEGMENTED_SESSIONS,
    "score_requests": SCORE_REQUESTS,
    "model_runs": MODEL_RUNS,
    "model_trees": MODEL_TREES,
    "prediction_log": PREDICTION_LOG,
    "experiments": EXPERIMENTS,
    "exposures": EXPOSURES,
}
