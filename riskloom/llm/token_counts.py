"""Count the tokens of a unigram segmentation without materializing them. No shuffle is required."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size, share, segment_sums
from riskloom.llm.corpus import sanitize_text
from riskloom.llm.lattice import Lattice, PieceMatcher
from riskloom.llm.vocabulary import PreTokenizer, Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`: the length of the text's most likely segmentation under the vocabulary's unigram probabilities.

    The distinct pre-tokens of each Arrow batch are inserted into a trie, the best score of each prefix is computed
    once, and each text sums the counts at its pre-tokens' terminal nodes. An out-of-vocabulary character counts as one
    token per byte. Ties resolve to the shortest segmentation. For a merge-based vocabulary, the result only
    approximates the length of the `encode` output.

    Each row is counted in full and independently, including duplicates and null ids. Null and empty texts count as 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = (
        PreTokenizer(vocabulary),
        PieceMatcher(vocabulary),
        vocabulary.log_probabilities(),
    )
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        pre_tokenize, matcher, log_probabilities = broadcast_model.value
        pre_tokens = pre_tokenize(texts)
        counts = Lattice(pre_tokens.distinct, matcher).token_counts(log_probabilities)
        return pa.array(segment_sums(counts[pre_tokens.index], pre_tokens.bounds))

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text()))
