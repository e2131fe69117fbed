"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir), where `data_dir` also contains the `labels` and
`benchmark` tables, and processes the full output of the previous stage. All stages but the last
preserve their input columns, including any extra ones. Empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks.llm.decontamination import drop_contaminated
from nudgeworks.llm.documents import unique_column_name
from nudgeworks.llm.line_templates import drop_template_lines
from nudgeworks.llm.packing import pack_documents
from nudgeworks.llm.simhash import drop_near_duplicates
from nudgeworks.llm.tables import load
from nudgeworks.llm.toxicity import drop_toxic, fit_toxicity
from nudgeworks.session import get_session, releasing_pins, create_scratch_folder
from nudgeworks.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it flags.

    Each text is scored as a whole. Null and empty texts are scored as zero-word sentences, and
    duplicate rows are kept or dropped together. If there are no toxic labels, all rows are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, load(spark, data_dir, "labels")))


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove recurring template lines, update `n_chars`, and drop documents left with no text.

    Texts that were already null or blank are kept unchanged. Duplicate rows count only once
    towards line frequencies.
    """
    backup_col = unique_column_name(docs, "own_removed_lines")
    cleaned_df = drop_template_lines(
        docs.withColumnRenamed("removed_lines", backup_col)
    )
    has_removed_lines = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(has_removed_lines, length).otherwise(F.col("n_chars"))
        )
    filtered_df = cleaned_df.filter(~has_removed_lines | F.col("text").rlike(r"\S"))
    return filtered_df.drop("removed_lines").withColumnRenamed(
        backup_col, "removed_lines"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest ID per group (nulls last).

    Null, empty and blank texts form one group. Exact duplicate rows are also deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences, splitting very long texts into chunks.

    A null or empty text contributes only its end token. Only `doc_id` and `text` are read.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_template_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents`, storing each result as Parquet in the shared folder."""
    docs = load(spark, data_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with releasing_pins():
            docs = write_table(stage(spark, docs, data_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
