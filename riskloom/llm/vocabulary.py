"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece can span."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.domain import InputError
from riskloom.llm.batches import flatten_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Repeated spaces, a tab, an uppercase letter and a full-width letter: any normalisation would change one of them.
_NORMALISATION_PROBE = " A  ａ\t"


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Those of text i are `distinct[index[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


class Vocabulary:
    """The pieces of a SentencePiece model file, with the space marker replaced by a plain space.

    The model must use identity normalisation, a dummy prefix and byte fallback, as the vocabularies of current
    language models do. `path` defaults to piece_bpe_32k.model in the TOKENIZER_DIR directory.
    """

    def __init__(self, path: str | None = None):
        self.model = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = self.library()
        piece_ids = range(processor.get_piece_size())
        self.pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in piece_ids
        ]
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids]
        )
        self.unknown_id = processor.unk_id()
        self.control_ids = [
            piece_id for piece_id in piece_ids if processor.is_control(piece_id)
        ]
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        reserved_ids = {self.unknown_id, *self.control_ids, *self.byte_ids}
        self.ids = {
            self.pieces[piece_id]: piece_id
            for piece_id in piece_ids
            if piece_id not in reserved_ids
        }
        preserves_text = (
            processor.normalize(_NORMALISATION_PROBE).replace(SPACE_MARKER, " ")
            == " " + _NORMALISATION_PROBE
        )
        if not preserves_text or self.unknown_id in self.byte_ids:
            raise InputError(
                "The SentencePiece model needs identity normalisation, a dummy prefix and byte fallback"
            )

    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def log_probabilities(self) -> np.ndarray:
        """Return unigram log probabilities. BPE models only store integer ranks, which are converted by Zipf's law."""
        regular_ids = np.array(list(self.ids.values()))
        scores = self.scores[regular_ids]
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(weights / weights.sum())
        # As in SentencePiece, an unknown character scores 10 less than the rarest piece.
        log_probs = np.full(len(self.pieces), scores.min() - 10)
        log_probs[regular_ids] = scores
        return log_probs


class PreTokenizer:
    """Splits texts between characters that are never adjacent in a piece, so segmentation is unaffected."""

    def __init__(self, vocabulary: Vocabulary):
        byte_pairs = {
            pair
            for piece in map(str.encode, vocabulary.ids)
            for pair in zip(piece, piece[1:])
        }
        can_split = np.ones((256, 256), bool)
        can_split[tuple(zip(*byte_pairs))] = False
        can_split[:, 0x80:0xC0] = False
        self.separates = can_split.ravel()

    def __call__(self, texts: pa.Array) -> PreTokens:
        normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        data, text_offsets = flatten_bytes(
            pc.if_else(
                pc.equal(normalised, ""),
                "",
                pc.binary_replace_slice(normalised, 0, 0, " "),
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
        )
        encoded = pre_tokens.dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(token_offsets, text_offsets),
        )
