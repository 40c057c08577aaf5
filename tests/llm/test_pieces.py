from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs, pieces
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_document_texts,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def coders(vocabulary):
    return pieces.Encoder(vocabulary), pieces.Decoder(vocabulary), vocabulary.library()


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.text()
        | st.text(" ▁aenrth.-=\n", max_size=400)
        | st.text("a ", min_size=300),
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(coders, texts):
    encoder, _, reference = coders
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(coders, id_lists):
    _, decoder, reference = coders
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


def test_heap_and_vectorized_merges_give_same_ids(coders, monkeypatch):
    texts = pa.array([generate_text(300, 1), *filter(None, EDGE_CASE_TEXTS)])
    vectorized_ids = coders[0].encode(texts)
    monkeypatch.setattr(pieces, "_LONGEST_IN_STEP", 0)
    assert coders[0].encode(texts) == vectorized_ids


def test_validation_detects_mismatched_token_ids(coders):
    ids = coders[0].encode(pa.array(["same", "else", "odd"]))
    assert coders[0].checked(pa.array(["same", "else", "odd"]), ids) == ids
    with pytest.raises(RuntimeError, match="other ids for a text of 3 characters"):
        coders[0].checked(pa.array(["same", "else", "old"]), ids)


def test_edge_case_rows_round_trip(spark, vocabulary, coders):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 2)]),
        (4, "x"),
        (None, "no id"),
    ]
    encoded_df = pieces.encode(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    decoded_df = pieces.decode(encoded_df, vocabulary)
    actual = decoded_df.collect()
    assert len(actual) == len(rows) and conflicting_columns_preserved(
        decoded_df, "token_ids", "decoded"
    )
    for row in actual:
        assert row.token_ids == coders[2].encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_handles_malformed_text_and_invalid_token_ids(spark, vocabulary):
    # These bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        pieces.decode(pieces.encode(malformed_df, vocabulary), vocabulary)
        .first()
        .decoded
        == "a�b"
    )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6],)], "token_ids array<long>"
    )
    assert to_sorted_tuples(pieces.decode(invalid_ids_df, vocabulary), "decoded") == [
        ("",),
        (" ⁇ " * 3,),
    ]
    assert pieces.decode(
        pieces.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_job_digests_match_sentencepiece(spark, small, coders):
    def compute_expected(text: str) -> tuple:
        ids = coders[2].encode(text)
        parts = ",".join(map(str, ids)), coders[2].decode(ids)
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    actual = to_sorted_tuples(jobs.sentencepiece_round_trip(spark, small))
    assert actual == [
        (doc_id, *compute_expected(text))
        for doc_id, text in sorted(load_document_texts(small).items())
    ]
