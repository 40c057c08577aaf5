"""Jobs that run the corpus operators with production parameters on the tables in a data directory."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import pieces
from riskloom.llm.batches import flatten_bytes
from riskloom.llm.corpus import held_out, read_table, text_bytes, expand_struct
from riskloom.llm.language import fit_languages, identify_languages
from riskloom.llm.lines import drop_duplicate_lines
from riskloom.llm.mixing import MixTarget, sample_mixture
from riskloom.llm.neighbours import build_index, search
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.vocabulary import Vocabulary

TOXICITY_THRESHOLD = 0.5


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode, validate and decode each document. Return its token count and hashes of its ids and decoded text."""
    vocabulary = Vocabulary(model_path)
    id_strings = pa.array(
        [f",{piece_id}" for piece_id in range(len(vocabulary.pieces))],
        pa.large_string(),
    )

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(round_trips: pa.Array) -> pa.Array:
        token_ids, decoded = round_trips.flatten()
        fields = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                sha256(flatten_bytes(id_strings.take(ids.values))[0][1:]).hexdigest()
                for ids in token_ids
            ],
            "decoded_sha256": [
                sha256(text.as_buffer()).hexdigest() for text in decoded
            ],
        }
        return pa.record_batch(fields).to_struct_array()

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return expand_struct(
        docs, compute_digests(pieces.round_trip(spark, vocabulary))
    ).drop("text")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary(model_path)
    )
    return token_counts.select("doc_id", "source", "n_tokens")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 100+ bytes. Return each document's removed spans and remaining text hash."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def document_languages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out()), Vocabulary(model_path))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in an earlier document. Return each document's line counts and remaining text hash."""
    deduplicated = drop_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def temperature_mix(
    spark: SparkSession,
    data_dir: str,
    target: MixTarget = MixTarget(),
    model_path: str | None = None,
) -> DataFrame:
    """Sample a training mixture that balances token shares across sources."""
    return sample_mixture(
        count_tokens(read_table(spark, data_dir, "documents"), Vocabulary(model_path)),
        target,
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `k` embeddings by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
