"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies. No shuffle is required."""

import re
from array import array
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    lengths_to_offsets,
    flatten_code_points,
    flatten_bytes,
    limit_arrow_batch_size,
    concat_ranges,
    share,
)
from riskloom.llm.corpus import sanitize_text
from riskloom.llm.vocabulary import PreTokenizer, Vocabulary

_NO_PIECE = -1
_LONGEST_IN_STEP = 256
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into a `token_ids` column, without BOS or EOS tokens.

    Every text in each Arrow batch is also encoded with the sentencepiece library, and the job fails on any mismatch.
    Each row is encoded in full and independently, including duplicates and rows without an id. Null and empty texts
    produce no tokens. When pairs have equal scores, the leftmost is merged first.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder_bc = share(docs.sparkSession, Encoder(vocabulary))

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return encoder_bc.value.checked(texts, encoder_bc.value.encode(texts))

    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    Control tokens produce no text, null and out-of-vocabulary ids decode to the unknown piece, each invalid UTF-8 byte
    becomes U+FFFD, and a null list decodes to an empty string.
    """
    limit_arrow_batch_size(df.sparkSession)
    decoder_bc = share(df.sparkSession, Decoder(vocabulary))

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decoder_bc.value.decode(ids)

    return df.withColumn("decoded", decode_udf(F.col("token_ids").cast("array<int>")))


def round_trip(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Return the `encode` and `decode` results as a struct, using one UDF to avoid a JVM round trip for the ids."""
    limit_arrow_batch_size(spark)
    codec_bc = share(spark, (Encoder(vocabulary), Decoder(vocabulary)))

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec_bc.value
        ids = encoder.checked(texts, encoder.encode(texts))
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["token_ids", "decoded"]
        )

    return round_trip_udf(sanitize_text())


class Encoder:
    """BPE encoder. For each distinct pre-token, tracks the adjacent symbol pairs that form a piece and merges the
    highest-scoring pair until no candidates remain."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pre_tokenize = PreTokenizer(vocabulary)
        piece_to_id = vocabulary.ids
        self.joined = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        # Each lookup table ends with a sentinel, which a failed lookup (index -1) resolves to.
        self.pairs, self.pair_ids = pd.Index(list(self.joined)), np.array(
            [*self.joined.values(), _NO_PIECE]
        )
        self.turn = np.append(
            np.unique(-vocabulary.scores, return_inverse=True)[1],
            len(vocabulary.scores),
        )
        char_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self.letters = pd.Index(list(char_to_id))
        self.letter_ids = np.array([*char_to_id.values(), _NO_PIECE])

    @cached_property
    def library(self):
        return self.vocabulary.library()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self.pre_tokenize(texts)
        symbols, offsets = self._spell(words.distinct)
        lengths = np.diff(offsets)
        is_short = lengths <= _LONGEST_IN_STEP
        self._merge_in_step(symbols, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span] = self._merge_by_heap(symbols[span].tolist())
        token_idx = np.flatnonzero(symbols != _NO_PIECE)
        ids_by_word = pa.LargeListArray.from_arrays(
            np.searchsorted(token_idx, offsets), symbols[token_idx].astype(np.int32)
        )
        ordered_ids = ids_by_word.take(words.index)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(words.bounds).cast(pa.int32()), ordered_ids.values
        )

    def checked(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Validate `ids` against the sentencepiece library and return them. Raises `RuntimeError` on a mismatch."""
        for text, actual_ids in zip(texts.to_pylist(), ids):
            if self.library.encode(text) != actual_ids.values.to_numpy().tolist():
                raise RuntimeError(
                    f"The sentencepiece library gives other ids for a text of {len(text):,} characters"
                )
        return ids

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' character ids, with byte fallback for unknown characters, and the word offsets."""
        data, offsets = flatten_bytes(words)
        is_char_start = data >> 6 != 2
        char_ids = self.letter_ids[
            self.letters.get_indexer(flatten_code_points(words)[0])
        ][np.cumsum(is_char_start) - 1]
        symbol_idx = np.flatnonzero(is_char_start | (char_ids == _NO_PIECE))
        symbols = np.where(
            char_ids == _NO_PIECE, np.array(self.vocabulary.byte_ids)[data], char_ids
        )
        return symbols[symbol_idx], np.searchsorted(symbol_idx, offsets)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized merges to short words in place. Each iteration merges every word's highest-scoring pair."""
        active_idx = concat_ranges(starts, lengths)
        while len(active_idx):
            offsets = lengths_to_offsets(lengths)
            ids = symbols[active_idx]
            candidates = self.pair_ids[
                self.pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            candidates[offsets[1:] - 1] = _NO_PIECE
            best_idx = (
                np.minimum.reduceat(
                    self.turn[candidates] << 32 | np.arange(len(active_idx)),
                    offsets[:-1],
                )
                % 2**32
            )
            can_merge = candidates[best_idx] != _NO_PIECE
            best_idx = best_idx[can_merge]
            keep_mask = np.repeat(can_merge, lengths)
            (
                symbols[active_idx[best_idx]],
                symbols[active_idx[best_idx + 1]],
                keep_mask[best_idx + 1],
            ) = (candidates[best_idx], _NO_PIECE, False)
            active_idx = active_idx[keep_mask]
            lengths = lengths[can_merge] - 1

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply merges to one long word, using a heap to avoid quadratic cost. Stale heap entries are skipped."""
        size, heap = len(ids), []
        next_idx = array("q", range(1, size + 1))
        prev_idx = array("q", range(-1, size))

        def make_heap_entry(left: int) -> int | None:
            if left >= 0 and ids[left] != _NO_PIECE and next_idx[left] < size:
                piece_id = self.joined.get(ids[left] << 32 | ids[next_idx[left]])
                if piece_id is not None:
                    return int(self.turn[piece_id]) << 64 | left << 32 | piece_id
            return None

        def push_candidates(*positions: int) -> None:
            for entry in map(make_heap_entry, positions):
                if entry is not None:
                    heappush(heap, entry)

        push_candidates(*range(size))
        while heap:
            entry = heappop(heap)
            left, piece_id = divmod(entry % 2**64, 2**32)
            if make_heap_entry(left) == entry:
                right = next_idx[left]
                ids[left], ids[right], next_idx[left], prev_idx[next_idx[right]] = (
                    piece_id,
                    _NO_PIECE,
                    next_idx[right],
                    left,
                )
                push_candidates(prev_idx[left], left)
        return ids


class Decoder:
    """Concatenates the bytes of each piece and strips the leading space added during encoding."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = {
            piece_id: piece.encode() for piece, piece_id in vocabulary.ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        surfaces[vocabulary.unknown_id] = (
            vocabulary.library().decode([vocabulary.unknown_id]).encode()
        )
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(vocabulary.pieces))]
        )
        self.opens_word = np.array(
            [piece.startswith(" ") for piece in vocabulary.pieces]
        )
        self.unknown_id = vocabulary.unknown_id

    def decode(self, lists: pa.ListArray) -> pa.Array:
        ids = lists.values.fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[lists.offsets.to_numpy()]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        is_nonempty = starts < ends
        first_visible_ids = ids[
            np.searchsorted(piece_offsets, starts[is_nonempty], side="right") - 1
        ]
        starts[is_nonempty] += self.opens_word[first_visible_ids]
        return pa.array(
            [_decode_utf8(data[start:end]) for start, end in zip(starts, ends)],
            pa.string(),
        )


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
