"""Pipeline that turns raw documents into a tokenised training mixture.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA OUT

Each stage consumes the full output of the previous stage and is materialized as Parquet before the next one starts, so
losing an executor only reruns tasks of the current stage. Every stage except the last preserves its input columns, and
empty input produces empty output. Texts are never truncated, regardless of length.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    deduplicate_by_id,
    read_table,
    temp_column_name,
    sanitize_text,
    expand_struct,
)
from riskloom.llm.jobs import TOXICITY_THRESHOLD, training_labels
from riskloom.llm.lines import drop_duplicate_lines
from riskloom.llm.mixing import join_sampled_documents, sample_mixture
from riskloom.llm.pieces import round_trip
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.storage import cleanup_scope, materialize
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.vocabulary import Vocabulary
from riskloom.session import build_session
from riskloom.workspace import delete_allocated_folder, allocate_folder


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents in `sf_dir` and drop the rows of `docs` that score as toxic.

    Scores depend only on each row's text. Null and empty texts are treated as non-toxic.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in an earlier document and recompute `n_chars`.

    A document that loses all its lines is kept with an empty text. Null texts stay null, rows are deduplicated by id,
    and rows with a null id are unchanged.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    deduped_df = drop_duplicate_lines(
        docs.select(
            "doc_id",
            "text",
            F.struct(*map(_quote_identifier, other_cols)).alias("others"),
        )
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    updated_cols = {"text": text, "n_chars": F.length(text).cast("long")}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts with no words form one cluster; null-id rows are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using temperature sampling. A document may appear zero or more times under the same id.

    A null source is treated as a separate source. Rows are deduplicated by id, and rows with a null id are not sampled.
    """
    docs = deduplicate_by_id(docs)
    return join_sampled_documents(
        docs, sample_mixture(count_tokens(docs, Vocabulary()))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, source, language and SentencePiece token ids, and whether the round trip is lossless.

    Every row is verified with the sentencepiece library. Null and empty texts have no tokens, and duplicates are kept.
    """
    return expand_struct(docs, round_trip(spark, Vocabulary())).select(
        "doc_id",
        "source",
        "lang",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == sanitize_text()).alias("lossless"),
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Intermediate data is deleted; the final output is kept."""
    docs = read_table(spark, sf_dir, "documents")
    stage_dir = None
    for name, stage in STAGES:
        previous_dir = stage_dir
        stage_dir = allocate_folder(spark, name)
        with cleanup_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            delete_allocated_folder(spark, previous_dir)
    return docs


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
