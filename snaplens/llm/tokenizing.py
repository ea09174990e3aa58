"""Compute token ids and sentence boundaries with a `tokenizers` tokenizer that discards whitespace."""

import itertools
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from snaplens.llm.arrays import (
    to_byte_array,
    to_list_array,
    unpack_list_array,
    counts_to_offsets,
)
from snaplens.llm.word_cache import WordCache
from snaplens.llm.words import WordSpans, is_alphanumeric, is_solid

_WORDS_PER_CALL = 256
_SAMPLE_TEXT = "It's 12  o'clock.\nAll is\twell,  isn't it ?"


@dataclass
class WordTokenizer:
    """Tokenizer that encodes each distinct word once per task and yields the same ids as encoding the full text.

    `definition` is the tokenizer's JSON. Special token strings are treated as plain text, so a document cannot
    inject an end-of-text token. `marks` lists the trailing punctuation that the tokenizer always splits off a word;
    splitting it off in advance reduces the number of distinct words.
    """

    definition: str
    marks: str = ""

    @classmethod
    def from_file(cls, path: Path | str) -> Self:
        """Load a tokenizer definition on the driver. Raise ValueError if its token ids depend on whitespace."""
        definition = Path(path).read_text("utf-8")
        tokenizer = Tokenizer.from_str(definition)

        def encode_parts(*parts: str) -> list[int]:
            return [
                token
                for part in parts
                for token in tokenizer.encode(part, add_special_tokens=False).ids
            ]

        if encode_parts(_SAMPLE_TEXT) != encode_parts(*_SAMPLE_TEXT.split()):
            raise ValueError(
                f"{path} encodes white space, so it cannot tokenize a text word by word"
            )
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [text]
        )
        last_chars = string.ascii_letters + string.digits
        split_marks = [
            m
            for m in ".,;:!?"
            if all(
                len(pre_tokenize(c + m)) == 2
                and encode_parts(c + m) == encode_parts(c, m)
                for c in last_chars
            )
        ]
        return cls(definition, "".join(split_marks))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        # Words never contain a newline, so a newline token can delimit the words batched into one call.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_strings = words.to_numpy(zero_copy_only=False)
        batch_texts = (
            "\n".join([*batch, ""])
            for batch in np.array_split(word_strings, len(words) // _WORDS_PER_CALL + 1)
        )
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch_texts
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
        delimiter_idx = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return to_list_array(
            np.append(0, delimiter_idx - np.arange(len(delimiter_idx))),
            np.delete(ids, delimiter_idx),
        )

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids with `end_id` after each text, the text offsets and the sentence end offsets.

        A sentence ends after a word that ends in `.`, `?` or `!`, or that is followed by a newline.
        """
        words = WordSpans(texts)
        last_byte = words.data[words.ends - 1]
        prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
        has_trailing_mark = (
            np.isin(last_byte, list(self.marks.encode()))
            & is_alphanumeric(prev_byte)
            & (prev_byte < 0x80)
        )
        first_part_idx = counts_to_offsets(1 + has_trailing_mark)
        part_lengths = np.ones(first_part_idx[-1], np.int64)
        part_lengths[first_part_idx[:-1]] = words.lengths - has_trailing_mark
        parts = to_byte_array(
            counts_to_offsets(part_lengths),
            words.data[is_solid(words.data)],
            pa.string(),
        )
        ids, part_offsets = unpack_list_array(
            self._cache.ids(parts, self._encode_words)
        )
        word_offsets = part_offsets[first_part_idx]
        text_offsets = word_offsets[words.offsets]

        is_sentence_end = np.isin(last_byte, list(b".?!")) | (
            words.data.take(words.ends, mode="clip") == 0x0A
        )
        end_word_idx = np.flatnonzero(is_sentence_end)
        text_idx = np.searchsorted(words.offsets, end_word_idx, "right") - 1
        sentence_ends = (word_offsets[end_word_idx + 1] + text_idx)[
            end_word_idx + 1 < words.offsets[text_idx + 1]
        ]
        return (
            np.insert(ids, text_offsets[1:], end_id),
            text_offsets + np.arange(len(text_offsets)),
            sentence_ends,
        )
