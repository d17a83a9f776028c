"""Encode blocks of texts with a pretrained tokenizer."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationlake.llm.arrays import hash_strings, lengths_to_offsets, to_list_array
from stationlake.llm.words import Words

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
ID_LIST_TYPE = pa.list_(pa.int32())
KNOWN_WORDS_BYTES = 40 * 2**20
WORDS_PER_CALL = 256

# Varied sample words, used to detect whether a tokenizer is sensitive to whitespace between words.
PROBE_WORDS = ("Word", "it's", "42", "?!", "\u0301é", "漢字")
PROBE_SEPARATORS = (" ", "\n", "\t", "\r", "\v", "\f", "  \n")

# For plain words, many tokenizers only lowercase and split off the trailing punctuation.
# The probes check whether a given tokenizer does so.
PLAIN_PUNCTUATION = ".,"
PLAIN_WORD_PATTERN = f"^[A-Za-z]+[{PLAIN_PUNCTUATION}]?$"
PLAIN_PROBES = [
    word + punct
    for word in ("a", "Word", ascii_letters)
    for punct in ("", *PLAIN_PUNCTUATION)
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer for the executors; ``version`` hashes its file and library version."""

    version: str
    library: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        file = Path(path)
        if file.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in one of {list(LIBRARY_BY_EXTENSION)}: {path}"
            )
        library = LIBRARY_BY_EXTENSION[file.suffix]
        content = file.read_bytes()
        library_version = f"{library} {metadata.version(library)}\n".encode()
        return cls(
            hashlib.sha256(library_version + content).hexdigest()[:32], library, content
        )

    @property
    def ignores_white_space(self) -> bool:
        """Whether a text's token ids are the concatenation of its words' token ids."""
        return isinstance(_load_encoder(self), _WordEncoder)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, without adding special tokens, truncating or padding."""
        return _load_encoder(self)(texts)


class _WordEncoder:
    """Encodes each distinct word once, caching the results up to ``KNOWN_WORDS_BYTES``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Sentinel: an empty word with the maximum hash keeps every binary search in bounds.
        self._words = pa.array([""])
        self._ids = pa.array([[]], ID_LIST_TYPE)
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._model_suffices = all(
            token.content.strip(ascii_letters + PLAIN_PUNCTUATION)
            for token in added_tokens
        ) and self._through_model(PLAIN_PROBES) == self._through_pipeline(PLAIN_PROBES)

    def _through_pipeline(self, words: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return to_list_array(
            np.array(encoded.ids, np.int32), lengths_to_offsets(counts)
        )

    def _through_model(self, words: list[str]) -> pa.ListArray:
        """Encode plain words, skipping the normalizer and pre-tokenizer, which dominate run time."""
        tokenize = self._tokenizer.model.tokenize
        punct_ids = {
            punct: [token.id for token in tokenize(punct)]
            for punct in PLAIN_PUNCTUATION
        }
        ids = [
            [token.id for token in tokenize(word.rstrip(PLAIN_PUNCTUATION).lower())]
            + punct_ids.get(word[-1], [])
            for word in words
        ]
        return pa.array(ids, ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = (
            np.asarray(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
            & self._model_suffices
        )
        chunks = [pa.array([], ID_LIST_TYPE)]
        for mask, encode in (
            (~is_plain, self._through_pipeline),
            (is_plain, self._through_model),
        ):
            selected = words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            starts = range(0, len(selected), WORDS_PER_CALL)
            chunks += [
                encode(selected[start : start + WORDS_PER_CALL]) for start in starts
            ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        words = words.take(order).cast(pa.string())
        hashes = hashes[order]
        positions = np.searchsorted(self._sorted_hashes, hashes)
        entries = self._entries[positions]
        is_cached = self._sorted_hashes[positions] == hashes
        is_cached[is_cached] = pc.equal(
            self._words.take(entries[is_cached]), words.filter(is_cached)
        )
        misses = np.flatnonzero(~is_cached)
        entries[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= KNOWN_WORDS_BYTES:
            self._ids = ids
            self._words = pa.concat_arrays([self._words, new_words])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, positions[misses], hashes[misses]
            )
            self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return ids.take(entries[np.argsort(order)])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = Words(texts)
        ids_by_word = self._ids_of(words.vocabulary).take(words.ids)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets]
        )


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids, cached across tasks in each worker."""
    if file.library == "sentencepiece":
        encode = SentencePieceProcessor(model_proto=file.content).encode
    else:
        tokenizer = Tokenizer.from_buffer(file.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if all(
            token.content.split() == [token.content] for token in added_tokens
        ) and all(
            encode(sep.join(["", first, second, ""])) == encode(first) + encode(second)
            for first, sep, second in product(
                PROBE_WORDS, PROBE_SEPARATORS, PROBE_WORDS
            )
        ):
            return _WordEncoder(tokenizer)
    return lambda texts: pa.array(
        [encode(text) for text in texts.to_pylist()], ID_LIST_TYPE
    )
