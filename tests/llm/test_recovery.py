"""Tests that results are unaffected by task retries and that models and indexes can be saved and reloaded."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chat import format_chats
from riskloom.llm.language import LanguageModel, fit_languages
from riskloom.llm.lines import drop_duplicate_lines
from riskloom.llm.mixing import sample_mixture
from riskloom.llm.neighbours import VectorIndex, build_index, search
from riskloom.llm.prefix_trie import build_trie
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity
from riskloom.llm.whitening import fit_whitening, whiten
from tests.compare import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_text

DOC_TO_TURN_EXPRS = (
    "doc_id % 21 AS conv_id",
    "doc_id AS turn",
    "'user' AS role",
    "left(text, 20) AS text",
)
OPERATORS = {
    "lines": drop_duplicate_lines,
    "simhash": near_duplicate_groups,
    "repeats": lambda docs: remove_repeats(docs, batches=2).select(
        "doc_id", F.hex("kept")
    ),
    "mixing": lambda docs: sample_mixture(
        docs.selectExpr(
            "doc_id", "string(doc_id % 3) AS source", "length(text) AS n_tokens"
        )
    ),
    "trie": lambda docs: build_trie(
        docs.selectExpr(*DOC_TO_TURN_EXPRS), turns_per_shard=3
    ).nodes.fillna(-1),
    "chats": lambda docs: format_chats(docs.selectExpr(*DOC_TO_TURN_EXPRS)),
    "whitening": lambda docs: whitened(
        docs.selectExpr("doc_id", "array(doc_id, length(text)) AS embedding")
    ),
}


def whitened(vectors: DataFrame) -> DataFrame:
    return whiten(vectors, fit_whitening(vectors)).selectExpr(
        "doc_id", "CAST(whitened AS array<decimal(9, 6)>)"
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Make the first attempt of every task that reads `df` fail after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    docs = make_documents_df(
        spark,
        enumerate(
            f"{generate_text(30, n % 7)}\n{generate_text(30, 100 + n % 21)}"
            for n in range(40)
        ),
    )
    assert (
        sorted(OPERATORS[name](fail_first_task_attempt(docs)).collect())
        == sorted(OPERATORS[name](docs).collect())
        != []
    )


def test_toxicity_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    # "zorgblatz" is a synthetic toxic word.
    texts = [generate_text(20, n) + " zorgblatz" * (n % 2) for n in range(40)]
    docs = make_documents_df(spark, enumerate(texts))
    path = f"{tmp_path}/model"
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    model.save(spark, path)
    scores = ToxicityModel.load(spark, path).predict(pa.array(texts))
    assert (
        scores.tolist() == model.predict(pa.array(texts)).tolist()
        and scores[0] < 0.5 < scores[1]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


@pytest.mark.parametrize(
    "examples", [[], [("the house is here", "en"), ("la casa está aquí", "es")]]
)
def test_language_model_round_trips(spark, vocabulary, tmp_path, examples):
    model = fit_languages(
        spark.createDataFrame(examples, "text string, lang string"), vocabulary, steps=1
    )
    model.save(spark, f"{tmp_path}/model")
    texts = pa.array(["the house", "la casa", *filter(None, EDGE_CASE_TEXTS)])
    assert LanguageModel.load(spark, f"{tmp_path}/model", vocabulary).predict(
        texts
    ) == model.predict(texts)


@pytest.mark.parametrize("count", [0, 120])
def test_vector_index_round_trips(spark, tmp_path, count):
    rows = list(
        enumerate(np.random.default_rng(0).standard_normal((count, 40)).tolist())
    )
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = build_index(vectors)
    index.save(f"{tmp_path}/index")
    actual = to_sorted_tuples(
        search(VectorIndex.load(spark, f"{tmp_path}/index"), vectors, k=3, probes=2)
    )
    assert len(actual) == 3 * count and actual == to_sorted_tuples(
        search(index, vectors, k=3, probes=2)
    )
