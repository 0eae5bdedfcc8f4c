"""A caching wrapper for a ``tokenizers`` tokenizer that encodes each distinct word only once."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each Python worker's word cache is cleared once it exceeds this size.
MAX_MEMORY_BYTES = 24 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = "The unheardof words,  don't\n\nstop... Été: 42 naïve e.g. ΟΔΟΣ 中文?! a\tb.\r\nplain words end"


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordTokenizer:
    """Produces the same token ids as running the wrapped tokenizer on full texts, without adding special tokens.

    Encoding word by word is several times faster, but is only correct for tokenizers that discard whitespace and split
    letters from punctuation. This is detected with a probe text; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_word = _encode_by_distinct_word(probe, self._encode_words).equals(
            self._encode_whole(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        return (
            _encode_by_distinct_word(texts, self._encode_words)
            if self._goes_by_word
            else self._encode_whole(texts)
        )

    def _forget(self) -> None:
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            (_pack_ids(encoding.ids) for encoding in encodings), pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode ``words`` after splitting off trailing punctuation, which greatly reduces cache misses."""
        return _encode_by_distinct_word(
            pc.replace_substring_regex(words, "([A-Za-z])([.,;:!?]+)$", r"\1 \2"),
            self._recall,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > MAX_MEMORY_BYTES:
            self._forget()
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.table(
            [misses, pa.array(self._learn(misses), pa.binary())],
            schema=self._known.schema,
        )
        self._known, lookup = pa.concat_tables(
            [self._known, new_entries]
        ), pa.concat_tables([hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _learn(self, words: pa.Array) -> Iterator[bytes]:
        # Normalization and pre-tokenization leave lowercase ASCII words unchanged, so those go straight to the model.
        plain_mask = pc.match_substring_regex(words, "^[a-z]+$")
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = self._in_full(
            words.filter(pc.invert(plain_mask)).to_numpy(zero_copy_only=False).tolist()
        )
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False),
            plain_mask.to_numpy(zero_copy_only=False),
        ):
            yield (
                _pack_ids([token.id for token in tokenize(word)])
                if is_plain
                else next(fallback_ids)
            )

    def _in_full(self, words: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids, bounds = _pack_ids(encoding.ids), 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (ids[start:end] for start, end in pairwise(bounds.tolist()))
