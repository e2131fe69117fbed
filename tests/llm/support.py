"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nudgeworks.operators.shapes import create_small_dataframe

SYLLABLES = (
    "ba be bo da de fa fe ga gu ha ke ku la le na ne pa pe ra ve wa ye za zu".split()
)

# The operators' internal column names, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc_key digest fields document copy key place cut row node hash count words start seen leaf"
    " fingerprint window at n bucket parent a.b Salt own_removed_lines"
).split()


def make_df(
    spark, rows: Iterable[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)}
    )


def has_clashing_columns(row) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def sentence(rng: random.Random, num_words: int = 10) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(sentence(rng) for _ in range(num_sentences))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            union = components[a] | components[b]
            components.update(dict.fromkeys(union, union))
    return {node: min(component) for node, component in components.items()}
