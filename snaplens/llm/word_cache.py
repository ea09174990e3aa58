"""Cache token ids so that each distinct word is tokenized once per task."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Size-limited cache of token ids by word. Once it is full, uncached words are re-encoded in every batch."""

    def __init__(self, capacity_bytes: int = 24 << 20) -> None:
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word, calling `encode` only on the distinct cache misses."""
        dict_array = words.dictionary_encode()
        # The cache is larger than the batch, so it is cheaper to hash the batch and scan the cache than the reverse.
        batch_indices = pc.index_in(self._words, value_set=dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        ids = self._ids
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(ids) + np.arange(len(misses))
            new_words = dict_array.dictionary.take(misses)
            ids = pa.concat_arrays([ids, encode(new_words).cast(ids.type)])
            if self._words.nbytes + self._ids.nbytes < self._capacity_bytes:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[dict_array.indices.to_numpy()])
