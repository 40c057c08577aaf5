"""Small synthetic corpora and DataFrame helpers for the tests."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "two words",
    "  Leading, trailing   and\ttabbed \r\n",
    "12345 !!! ---",
    "ÀÉÎ İstanbul ß ǅ é   \x85 done",
    "日本語のテキスト 🙂🏳️‍🌈 \U0010ffff",
    "<s> </s> <unk> <0x41> ▁ ▁▁marked � \x00 end",
    "a" * 700,
    " " * 300 + "late",
]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "score key shard count block epoch weight fingerprint component_id bucket start spans kept kept_text n_tokens "
    "token_ids decoded lang_pred n_lines n_dropped sketch whitened formatted row others list rank a.b"
).split()


def generate_words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuñé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame with up to three partitions from (doc_id, text) pairs."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(result: DataFrame, *replaced_columns: str) -> bool:
    """Return whether column names are unique and the conflicting columns, except `replaced_columns`, are unchanged."""
    row = result.first().asDict()
    return len(row) == len(result.columns) and all(
        row[name] == "mine" for name in set(CONFLICTING_COLUMNS) - set(replaced_columns)
    )


def load_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
