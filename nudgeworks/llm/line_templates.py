"""Remove boilerplate lines whose template recurs across documents.

Templates are mined with a fixed-depth parse tree, as in log parsing (He et al., 2017). Each line
is routed to a leaf by its token count and leading tokens, and its rarest fields within that leaf
are treated as variables. Unlike a greedy merge, this is independent of line order and needs only
counts, so a leaf of any size can be distributed across tasks without changing its templates.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh32_digest

from nudgeworks.llm.batches import (
    find_run_boundaries,
    get_rows_per_partition,
    text_slices,
    rebatch_by_key,
)
from nudgeworks.llm.documents import (
    DOCUMENT_KEYS,
    document_key_columns,
    sanitized_text,
    join_document_results,
)
from nudgeworks.operators.joins import skew_left_join, broadcast_or_skew_join
from nudgeworks.session import materialize, create_scratch_folder, ship_package
from nudgeworks.sources.tables import write_table

MIN_LEAF_LINES = 1_000
MAX_LEAF_LINES = 100_000
# Leaves with more fields than this are also distributed across tasks, regardless of line count.
MAX_LEAF_FIELDS = 1_600_000

# Numbers, dates, ids, email addresses and URLs are treated as variables in any position.
_VARIABLE = re.compile(rb"[0-9@:](?:(?<!:)|//)")
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_WILDCARD = b"<*>"
_LINES = (
    "doc_key long, digest int, line_no int, leaf long, variables int, fields array<int>"
)

# The outer `transform` only binds the lines to a variable, so each text is split once.
_REMAINING_TEXT = r"""
    transform(array(split(text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n]), '\n'
    ))[0]
"""


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 3,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    keep_first: bool = True,
) -> DataFrame:
    """Remove recurring lines from `text` and record their zero-based indices in `removed_lines`.

    Tokens containing a digit, `@` or `://` are masked first, unless no word would remain. Lines
    that share a template match on token count, their `leading_tokens` and at least `similarity` of
    all tokens. A template is recurring if it appears in at least `min_docs` documents. With
    `keep_first`, its lines are kept in the document with the smallest id, so heavily duplicated
    text is not lost entirely.

    All rows are returned. Null texts stay null, blank lines are always kept, and a text with every
    line removed becomes empty. Lines of any length are compared by per-token hashes. Rows with the
    same id and text count as one document and get the same result; null ids sort last. Other
    columns pass through, except an existing `removed_lines`, which is replaced.
    """
    if min_docs < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "Needs min_docs >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
        )
    ship_package(docs.sparkSession)
    parse = partial(_parse_texts, leading=leading_tokens, similarity=similarity)
    parsed = docs.select(*document_key_columns(), sanitized_text()).mapInArrow(
        parse, _LINES
    )
    scratch_folder = create_scratch_folder(docs.sparkSession, "templates")
    lines = write_table(parsed, f"{scratch_folder}/lines")
    max_lines = get_rows_per_partition(
        docs.sparkSession, lines.count(), MIN_LEAF_LINES, MAX_LEAF_LINES
    )
    large_leaves = materialize(
        lines.groupBy("leaf")
        .agg(F.count("*").alias("count"), F.sum(F.size("fields")).alias("fields"))
        .where((F.col("count") > max_lines) | (F.col("fields") > MAX_LEAF_FIELDS))
        .drop("fields")
    )
    if large_leaves.isEmpty():
        recurring = _find_recurring_in_small_leaves(lines, min_docs)
    else:
        large_leaves = large_leaves.withColumn("is_large", F.lit(True))
        lines = broadcast_or_skew_join(
            lines, large_leaves, ["leaf"], "count", DOCUMENT_KEYS
        )
        small_leaf_matches = _find_recurring_in_small_leaves(
            lines.where("is_large IS NULL"), min_docs
        )
        recurring = small_leaf_matches.union(
            _find_recurring_in_large_leaves(lines.where("is_large"), min_docs)
        )
    removed_lines = materialize(
        (recurring.where("NOT is_first") if keep_first else recurring)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    # The hashes use nearly as much disk as the texts, so delete them before shuffling the texts.
    scratch_folder.remove()
    # A shuffled hash join streams the texts, so they are never sorted or spilled. Line numbers
    # compress too well for their on-disk size to show whether a broadcast would be safe.
    return join_document_results(docs, removed_lines.hint("shuffle_hash")).withColumns(
        {
            "text": F.expr(f"if(removed_lines IS NULL, text, {_REMAINING_TEXT})"),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )


def _parse_texts(
    batches: Iterable[pa.RecordBatch], leading: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        parsed = [
            (row, line_no, *_parse_line(line, leading, similarity))
            for row, text in enumerate(docs["text"].cast(pa.binary()).to_pylist())
            for line_no, line in enumerate(text.split(b"\n"))
            if line and not line.isspace()
        ]
        if not parsed:
            continue
        rows, line_nos, leaves, variable_counts, fields = zip(*parsed)
        offsets = (np.cumsum([0, *map(len, fields)]) // 4).astype(np.int32)
        columns = {name: docs[name].take(pa.array(rows)) for name in DOCUMENT_KEYS} | {
            "line_no": pa.array(line_nos, pa.int32()),
            "leaf": np.frombuffer(b"".join(leaves), "<i8"),
            "variables": pa.array(variable_counts, pa.int32()),
            "fields": pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(fields), "<i4")
            ),
        }
        yield pa.record_batch(columns)


def _parse_line(
    line: bytes, leading: int, similarity: float
) -> tuple[bytes, int, bytes]:
    """Return a line's leaf hash, the number of fields allowed to vary, and all field hashes."""
    tokens = line.split()
    if _VARIABLE.search(line):
        masked = [_WILDCARD if _VARIABLE.search(token) else token for token in tokens]
        tokens = masked if any(map(_LETTER.search, masked)) else tokens
    max_variables = int(
        (len(tokens) - tokens.count(_WILDCARD)) * (1 - similarity) + 1e-9
    )
    leaf = xxh3_64_digest(b" ".join([b"%d" % len(tokens), *tokens[:leading]]))
    fields = tokens[leading:]
    return leaf, min(max_variables, len(fields)), b"".join(map(xxh32_digest, fields))


def _find_recurring_in_small_leaves(lines: DataFrame, min_docs: int) -> DataFrame:
    """Find lines with recurring templates, using a single shuffle to partition by leaf."""

    def mine_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "leaf"):
            leaf_sizes = np.diff(find_run_boundaries(batch["leaf"].to_numpy()))
            batch = batch.filter(np.repeat(leaf_sizes >= min_docs, leaf_sizes))
            if not len(batch):
                continue
            candidates = batch.select([*DOCUMENT_KEYS, "line_no"])
            doc_ranks = candidates.to_pandas().groupby(DOCUMENT_KEYS).ngroup()
            by_template = doc_ranks.groupby(_assign_template_ids(batch))
            is_first = pa.array(doc_ranks == by_template.transform("min"))
            is_recurring = pa.array(by_template.transform("nunique") >= min_docs)
            yield candidates.append_column("is_first", is_first).filter(is_recurring)

    by_leaf = lines.drop("is_large").repartition("leaf").sortWithinPartitions("leaf")
    return by_leaf.mapInArrow(
        mine_templates, "doc_key long, digest int, line_no int, is_first boolean"
    )


def _assign_template_ids(lines: pa.RecordBatch) -> np.ndarray:
    """Return a template id for each line. The batch must contain only complete leaves."""
    _, first_rows, leaf_ids = np.unique(
        lines["leaf"].to_numpy(), return_index=True, return_inverse=True
    )
    offsets = np.r_[0, np.cumsum(pc.list_value_length(lines["fields"]).to_numpy())]
    line_indices = np.repeat(np.arange(len(lines)), np.diff(offsets))
    positions = np.arange(len(line_indices)) - offsets[line_indices]
    hashes = lines["fields"].flatten().to_numpy().view(np.uint32).astype(np.int64)
    # Lines in a leaf have equal length, so the first line's field offsets serve as column ids.
    column_ids = offsets[first_rows[leaf_ids]][line_indices] + positions
    _, inverse, counts = np.unique(
        column_ids << 32 | hashes, return_inverse=True, return_counts=True
    )
    rarest_first = np.argsort(line_indices << 32 | counts[inverse], kind="stable")
    hashes[rarest_first[positions < lines["variables"].to_numpy()[line_indices]]] = -1
    templates = zip(
        leaf_ids.tolist(),
        (hashes[start:end].tobytes() for start, end in pairwise(offsets.tolist())),
    )
    template_ids = {}
    return np.array(
        [template_ids.setdefault(template, len(template_ids)) for template in templates]
    )


def _find_recurring_in_large_leaves(lines: DataFrame, min_docs: int) -> DataFrame:
    """Find recurring lines in leaves too large for one task, using aggregations and skew joins."""
    lines = lines.withColumn("form", F.xxhash64("leaf", "variables", "fields"))
    fields = (
        materialize(
            lines.groupBy("form", "leaf", "variables", "fields").agg(
                F.count("*").alias("lines")
            )
        )
        .select("*", F.posexplode_outer("fields").alias("place", "field"))
        .withColumn("cell", F.xxhash64("leaf", "place", "field"))
        .drop("fields", "field")
    )
    support = fields.groupBy("cell").agg(
        F.sum("lines").alias("support"), F.count("*").alias("n")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("support", "place", "cell")))
    constants = F.slice(rarest_first, F.col("variables") + 1, F.size(rarest_first))
    template_lookup = materialize(
        skew_left_join(fields, support, ["cell"], "n", ["form"])
        .groupBy("form", "leaf", "variables", "lines")
        .agg(F.xxhash64("leaf", constants).alias("template"))
        .select("form", "template", "lines")
    )
    matches = skew_left_join(
        lines.select(*DOCUMENT_KEYS, "line_no", "form"),
        template_lookup,
        ["form"],
        "lines",
        DOCUMENT_KEYS,
    )
    matches = materialize(
        matches.groupBy("template", *DOCUMENT_KEYS).agg(
            F.collect_set("line_no").alias("line_nos")
        )
    )
    doc_key = F.struct(*DOCUMENT_KEYS)
    templates = matches.groupBy("template").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("docs")
    )
    return (
        skew_left_join(
            matches,
            templates.where(F.col("docs") >= min_docs),
            ["template"],
            "docs",
            DOCUMENT_KEYS,
        )
        .where("first IS NOT NULL")
        .select(
            *DOCUMENT_KEYS,
            F.explode("line_nos"),
            (doc_key == F.col("first")).alias("is_first"),
        )
    )
