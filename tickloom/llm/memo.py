"""A size-bounded cache of word encodings that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Larger slices have a higher proportion of duplicate words per lookup.
CACHE_SLICE_BYTES = 5 << 20


class WordEncodingCache:
    """Caches word encodings in Arrow arrays, which are a quarter of the size of a dict and faster to search.

    ``encode_batch`` maps a list of words to a list of bytes. When the cache exceeds ``max_bytes``, the newest half of
    the entries is evicted, since frequent words tend to be seen early.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], list[bytes]],
        max_bytes: int = 32 << 20,
    ):
        self._encode_all = encode_batch
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._codes = pa.array([], pa.binary())

    def encode(self, word_lists: pa.ListArray) -> pa.Array:
        """Return the concatenated encodings for each list of words."""
        words = word_lists.flatten().dictionary_encode()
        self._forget_surplus()
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._codes = pa.concat_arrays(
            [
                self._codes,
                pa.array(self._encode_all(new_words.to_pylist()), pa.binary()),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        encodings = self._codes.take(cache_indices).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encodings), b""
        )

    def _forget_surplus(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._codes.nbytes > self._max_bytes
        ):
            self._words, self._codes = (
                self._words[: len(self._words) // 2],
                self._codes[: len(self._codes) // 2],
            )
