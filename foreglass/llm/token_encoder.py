"""Batch tokenisation with a ``tokenizers`` model, encoding each distinct word only once."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from foreglass.llm.batches import binary_column, to_buffer_and_offsets
from foreglass.llm.hashing import lengths_to_offsets
from foreglass.llm.texts import TextBuffer, byte_class

WORDS_PER_BATCH = 128
WORD_SEPARATOR = "\0"

# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# Non-ASCII Unicode whitespace.
WIDE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
WIDE_SPACE_END = byte_class(space[-1] for space in WIDE_SPACES)
BEFORE_WIDE_SPACE_END = byte_class(space[-2] for space in WIDE_SPACES)
SPACE = byte_class(b" \n")
VISIBLE = byte_class(range(0x21, 0x100))
LETTER_OR_DIGIT = byte_class((string.ascii_letters + string.digits).encode())
PUNCTUATION = byte_class(string.punctuation.encode())


class TokenEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Output is never truncated or padded. A byte-level BPE model never merges across the start of whitespace, or from
    a letter or digit into punctuation. Texts are split at these boundaries and each distinct piece is encoded once,
    which is several times faster. Other models fall back to encoding each distinct text. With ``plain_specials``,
    special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_strings = [
            token.content
            for token in added_tokens
            if not (plain_specials and token.special)
        ]
        self.cuts_words = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self.bare_model = (
            _build_word_tokenizer(self.tokenizer) if self.cuts_words else None
        )

    def encode(
        self, columns: Sequence[pa.Array], id_dtype: np.dtype
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each text column."""
        pieces, piece_bounds = zip(*map(self._pieces, columns))
        dict_encoded = pa.chunked_array(pieces).dictionary_encode()
        dictionary = (
            dict_encoded.chunk(0).dictionary
            if len(dict_encoded)
            else pa.array([], pa.binary())
        )
        encoded = self._encode_distinct(dictionary.cast(pa.string()), id_dtype)
        indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for start, bounds in zip(
            lengths_to_offsets([len(column) for column in pieces]), piece_bounds
        ):
            content, byte_bounds = to_buffer_and_offsets(
                encoded.take(indices.slice(start, bounds[-1]))
            )
            yield np.frombuffer(content, id_dtype), byte_bounds[
                bounds
            ] // id_dtype.itemsize

    def _pieces(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = TextBuffer(column)
        is_boundary = np.zeros(texts.size + 1, bool)
        if self.cuts_words:
            is_visible = texts.among(VISIBLE).copy()
            is_visible[1:] &= ~(
                texts.among(WIDE_SPACE_END)[1:]
                & texts.among(BEFORE_WIDE_SPACE_END)[:-1]
            )
            is_boundary[1:-1] = is_visible[:-1] & texts.among(SPACE)[1:]
            is_boundary[1:-1] |= (
                texts.among(LETTER_OR_DIGIT)[:-1] & texts.among(PUNCTUATION)[1:]
            )
            for added_token in self.added_strings:
                for row in np.flatnonzero(
                    pc.match_substring(column, added_token).fill_null(False)
                ):
                    is_boundary[texts.bounds[row] : texts.bounds[row + 1]] = False
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return binary_column(
            to_buffer_and_offsets(column)[0], offsets
        ), np.searchsorted(offsets, texts.bounds)

    def _encode_distinct(self, pieces: pa.Array, id_dtype: np.dtype) -> pa.Array:
        """Encode each piece, packing its token ids into one binary value."""
        is_word = pc.and_(
            pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN),
            self.bare_model is not None,
        )
        ids = [np.zeros(0, id_dtype)]
        counts = [np.zeros(0, np.int64)]
        for mask, encode in (
            (pc.invert(is_word), self._encode_pieces),
            (is_word, self._encode_words),
        ):
            subset = pieces.filter(mask)
            for start in range(0, len(subset), WORDS_PER_BATCH):
                batch_ids, batch_counts = encode(
                    subset.slice(start, WORDS_PER_BATCH)
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
                ids.append(batch_ids.astype(id_dtype))
                counts.append(batch_counts)
        encoded = binary_column(
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts)) * id_dtype.itemsize,
        )
        return encoded.take(pc.subtract(pc.rank(is_word), 1))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one separator-delimited string, since they need no further pre-tokenisation."""
        ids = np.array(
            self.bare_model.encode_batch_fast([WORD_SEPARATOR.join(["", *words, ""])])[
                0
            ].ids
        )
        is_separator = ids == ids[0]
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator)) - 1


def _build_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a byte-level tokenizer with the same model but no pre-tokenizer.

    Returns ``None`` unless the model treats a word boundary the same as a separator token that never merges.
    """
    model = tokenizer.model
    word_tokenizer = Tokenizer(tokenizer.model)
    if (
        not isinstance(model, BPE)
        or model.ignore_merges
        or model.end_of_word_suffix
        or model.continuing_subword_prefix
    ):
        return None
    word_tokenizer.normalizer = normalizers.ByteLevel()
    separator = word_tokenizer.normalizer.normalize_str(WORD_SEPARATOR)
    return (
        word_tokenizer
        if [token for token in word_tokenizer.get_vocab() if separator in token]
        == [separator]
        else None
    )
