"""FracMinHash document sketches, which keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-size sketch, these grow with the text. They can therefore estimate the containment of a short text in a
very long one, and the union of sketches is the sketch of the union. Only built-in Spark SQL functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import bind_once, sanitize_text
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize

SHINGLE_WORDS = 5
SCALE = 8
# Longer words, as in scripts written without spaces, are replaced by their n-grams of `RUN_CHARACTERS` characters.
MAX_WORD_LENGTH = 32
RUN_CHARACTERS = 6
# Sentinel join key for an empty sketch. Real hashes are never negative.
_NO_HASH = -1


def with_sketch(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `sketch` column. Each row is sketched in full and independently, including duplicates and null ids."""
    return docs.withColumn("sketch", sketch(sanitize_text(), scale, shingle_words))


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct word shingle hashes that fall in the lowest 1 / `scale` of the hash range.

    Words are lowercased and split on ASCII whitespace, and very long ones are split into character n-grams. A text
    with too few words forms a single shingle. A null or blank text has an empty sketch, as may any text with only a
    few times `scale` words.
    """

    def tokenize_word(word: Column) -> Column:
        ngrams = F.regexp_extract_all(word, F.lit(f"(?s)(?=(.{{{RUN_CHARACTERS}}}))."))
        return F.when(F.length(word) > MAX_WORD_LENGTH, ngrams).otherwise(F.array(word))

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + n) for n in range(shingle_words))), 1
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array().cast("array<long>")
        )

    all_hashes = bind_once(
        F.flatten(
            F.transform(
                F.array_remove(F.split(F.lower(text), r"\s+"), ""), tokenize_word
            )
        ),
        hash_shingles,
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(all_hashes, lambda value: value <= (2**63 - 1) // scale)
        )
    )


def merge(left: Column, right: Column) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return F.sort_array(F.array_union(left, right))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale` without rereading the text."""
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query`'s shingles that also occur in `reference`; null if `query` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of the two shingle sets; null if both sketches are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint(text: Column, hashes: Column) -> Column:
    """Return the hex-encoded sketch, prefixed with a hash of the full text to distinguish texts with empty sketches."""
    return F.concat_ws(
        ":", sketch_to_hex(F.array(F.xxhash64(text))), sketch_to_hex(hashes)
    )


def null_safe_containment(
    text: Column, hashes: Column, other_text: Column, other_hashes: Column
) -> Column:
    """Return `containment` in the other text, never null. An empty sketch scores 1 if the texts are equal, else 0."""
    return F.coalesce(
        containment(hashes, other_hashes),
        (F.xxhash64(text) == F.xxhash64(other_text)).cast("double"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Return the sketch of a whole corpus as one row per `hash`, since it can be too large for an array."""
    return sketches.select(F.explode_outer("sketch").alias("hash")).dropna().distinct()


def containment_in_corpus(sketches: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
    """Return (doc_id, containment): the estimated fraction of each document's shingles that occur in another corpus.

    `corpus_sketch` must come from `merge_sketches` at the same scale. An empty sketch yields null. Rows with the same
    id, including null, are aggregated together. Each distinct hash is looked up once, however many documents have it.
    """
    hashes = materialize(
        sketches.select("doc_id", F.explode_outer("sketch").alias("hash")).fillna(
            {"hash": _NO_HASH}
        )
    )
    lookup = materialize(
        hashes.groupBy("hash")
        .count()
        .join(corpus_sketch.withColumn("known", F.lit(True)), "hash", "left")
    )
    fraction = F.try_divide(F.count("known"), F.count_if(F.col("hash") != _NO_HASH))
    return (
        join_skewed(hashes, lookup, "hash", "count")
        .groupBy("doc_id")
        .agg(fraction.alias("containment"))
    )
