"""Batch tokenization with public BPE vocabularies and a whole-token fast path.

Text is split into pre-tokens at boundaries that no token can span. When a vocabulary is loaded,
each of its strings is encoded in isolation to verify which ones produce a single token. Pre-tokens
that match such a string are resolved by lookup. Only the rest are merged by the tokenizer library,
and the results are cached per task.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import cache
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from barloom.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    to_byte_buffer,
    isin_bytes,
)

MergeFn = Callable[[list[str]], list[list[int]]]

# Bytes of text to encode per batch. Each distinct pre-token in a batch costs one lookup.
BATCH_BYTES = 2 * 2**20

_TOKEN_ID_DTYPE = np.dtype(np.int32)
_SPACE = ord(" ")
# Per-string library overhead exceeds the cost of merging, so pre-tokens are concatenated into runs.
_RUN_LENGTH = 64
_RUNS_PER_CALL = 8
# A task evicts all cached merge results once it holds more than this many pre-tokens (~150 MB).
_MAX_CACHE_SIZE = 2**20


class Vocabulary(ABC):
    """The tokenizer state that tasks need. Its size is bounded by that of the tokenizer file.

    Attributes:
        token_bytes: The length in bytes of each token's text, indexed by token id.
        whole_tokens: Maps each string verified to encode as one token to its id, as bytes.
    """

    def __init__(self, strings: list[str], token_bytes: list[int]):
        encodings = zip(strings, self.open()(strings), strict=True)
        self.whole_tokens = {
            string.encode(): np.array(ids, _TOKEN_ID_DTYPE).tobytes()
            for string, ids in encodings
            if len(ids) == 1
        }
        self.token_bytes = np.array(token_bytes)

    @abstractmethod
    def open(self) -> MergeFn:
        """Load the tokenizer and return a function that encodes normalised strings to token ids."""

    @abstractmethod
    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Flag each byte of normalised text that follows a boundary no token can span."""

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts for BPE merging."""
        return texts


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback and identity normalisation."""

    _MARK = "▁"
    # The serialised message `normalizer_spec { add_dummy_prefix: false }`. When appended to a
    # serialised model, Protocol Buffers merges it into that model.
    _WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
    # A probe string that each of SentencePiece's normalisation rules would change.
    _PROBE = " A\ufb01\u00a0e\u0301  \t\n "

    def __init__(self, model: bytes):
        self._model = model + self._WITHOUT_PREFIX
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(tokenizer.get_piece_size())
        strings = [
            tokenizer.id_to_piece(token_id).replace(self._MARK, " ") for token_id in ids
        ]
        is_byte = [tokenizer.is_byte(token_id) for token_id in ids]
        if (
            tokenizer.normalize(self._PROBE).replace(self._MARK, " ")
            != " " + self._PROBE
            or sum(is_byte) != 256
            or any(re.search("[^ ] ", string) for string in strings)
        ):
            raise ValueError(
                "The model normalises, lacks byte fallback or merges across words"
            )
        lengths = [
            1 if is_byte[token_id] else len(strings[token_id].encode())
            for token_id in ids
        ]
        super().__init__(strings, lengths)

    def open(self) -> MergeFn:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=self._model)
        return lambda strings: tokenizer.encode(strings, num_threads=1)

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        is_space = data == _SPACE
        return is_space & ~np.roll(is_space, 1)

    def normalize(self, texts: pa.Array) -> pa.Array:
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        without_markers = pc.replace_substring(texts.cast(pa.string()), self._MARK, " ")
        return pc.binary_join_element_wise(prefix, without_markers, "")


class ByteLevelBPEVocabulary(Vocabulary):
    """A byte-level BPE tokenizer in the `tokenizers` format, with the standard split pattern.

    Most merging is delegated to `tiktoken`, which produces the same ids several times faster.
    """

    _PATTERN = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    # On a huge word or whitespace run, `tiktoken` may take quadratic time or overflow its stack.
    _MAX_QUICK_LENGTH = 4096
    _BLANKS, _STOPS, _LETTERS = b" \t\r\n", b".,;:!?", ascii_letters.encode()
    _VISIBLE = bytes(range(0x21, 0x7F))
    # The UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    _LEADS_VISIBLE = bytes(range(0xC3, 0xE0))

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = {token["id"]: token for token in config["added_tokens"]}
        delimiters = {*self._BLANKS, *self._STOPS}
        if (
            config["normalizer"]
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens.values()
            )
            or any(
                delimiters & set(token["content"].encode())
                for token in added_tokens.values()
            )
        ):
            raise ValueError(
                "The tokenizer normalises, or does not split as byte-level BPE does"
            )
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._added = {
            token["content"]: token_id for token_id, token in added_tokens.items()
        }
        self._ranks = _merge_ranks(tokenizer_json, added_tokens)
        token_to_id = self._ranks | {
            content.encode(): token_id for content, token_id in self._added.items()
        }
        tokens = sorted(token_to_id, key=token_to_id.get)
        super().__init__(
            [token.decode(errors="replace") for token in tokens], list(map(len, tokens))
        )

    def open(self) -> MergeFn:
        tokenizer = tiktoken.Encoding(
            "bytes",
            pat_str=self._PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )
        get_fallback_tokenizer = cache(
            lambda: tokenizers.Tokenizer.from_str(self._definition)
        )

        def encode_string(string: str) -> list[int]:
            if len(string) > self._MAX_QUICK_LENGTH:
                return (
                    get_fallback_tokenizer()
                    .encode(string, add_special_tokens=False)
                    .ids
                )
            return tokenizer.encode(string, allowed_special="all")

        return lambda strings: list(map(encode_string, strings))

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Flag whitespace after a visible character and punctuation after a letter."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = isin_bytes(data[:-1], self._VISIBLE)
        is_boundary[2:] |= isin_bytes(data[:-2], self._LEADS_VISIBLE)
        is_boundary &= isin_bytes(data, self._BLANKS)
        is_boundary[1:] |= isin_bytes(data[:-1], self._LETTERS) & isin_bytes(
            data[1:], self._STOPS
        )
        return is_boundary


def _merge_ranks(tokenizer_json: str, added_ids: Collection[int]) -> dict[bytes, int]:
    """Map each token's bytes to its id, after validating that the ids are exact merge ranks.

    This holds if the ids increase in merge order and each token encodes to itself in isolation:
    two adjacent tokens that form a token can then only be the pair in its own merge rule.
    """
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    token_to_id = tokenizer.get_vocab()
    tokens = [token for token in token_to_id if token_to_id[token] not in added_ids]
    merged_ids = [
        token_to_id["".join(pair)]
        for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)) or any(
        len(model.tokenize(token)) > 1 for token in tokens
    ):
        raise ValueError("The tokenizer's ids do not follow its merges")
    # The file stores printable bytes as is and maps the rest to successive code points from U+0100.
    unprintable_bytes = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(unprintable_bytes, start=0x100))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_to_id[token]
        for token in tokens
    }


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `.model` or `.json` file. Raise `ValueError` if the fast path would be inexact."""
    path = Path(path)
    if path.suffix == ".model":
        return SentencePieceVocabulary(path.read_bytes())
    return ByteLevelBPEVocabulary(path.read_text(encoding="utf-8"))


class Encoder:
    """A per-task encoder that caches the token ids of pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merge = vocabulary.open()
        self._known = dict(vocabulary.whole_tokens)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the number of its tokens that are whole pre-tokens."""
        ids, codes, bounds = self._encode_pre_tokens(texts)
        lengths = (pc.binary_length(ids).to_numpy() // _TOKEN_ID_DTYPE.itemsize).take(
            codes
        )
        return np.diff(lengths_to_bounds(lengths)[bounds]), np.diff(
            lengths_to_bounds(lengths == 1)[bounds]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's bounds in it."""
        ids, codes, bounds = self._encode_pre_tokens(texts)
        data, byte_bounds = to_byte_buffer(ids.take(codes))
        return (
            data.view(_TOKEN_ID_DTYPE),
            byte_bounds[bounds] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_pre_tokens(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the ids per distinct pre-token, all dictionary codes and each text's bounds."""
        data, bounds = to_byte_buffer(self._vocabulary.normalize(texts))
        is_boundary = np.append(self._vocabulary.may_cut(data), True)
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        pre_tokens = binary_array(data, split_offsets).dictionary_encode()
        return (
            self._look_up(pre_tokens.dictionary),
            pre_tokens.indices.to_numpy(),
            split_offsets.searchsorted(bounds),
        )

    def _look_up(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, running BPE merges only on cache misses."""
        if len(self._known) > _MAX_CACHE_SIZE:
            self._known = dict(self._vocabulary.whole_tokens)
        ids = pa.array(list(map(self._known.get, _values(pre_tokens))), pa.binary())
        cache_misses = pre_tokens.filter(ids.is_null())
        merged_ids = self._merge_each(cache_misses)
        self._known.update(zip(_values(cache_misses), _values(merged_ids), strict=True))
        return pc.replace_with_mask(ids, ids.is_null(), merged_ids)

    def _merge_each(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens, concatenating adjacent ones where no token can span their boundary."""
        data, bounds = to_byte_buffer(pre_tokens)
        is_run_boundary = ~np.append(self._vocabulary.may_cut(data), False)[bounds]
        is_run_boundary[::_RUN_LENGTH] = True
        runs = binary_array(data, bounds[is_run_boundary]).view(pa.string()).to_pylist()
        encoded_runs = chain.from_iterable(
            map(self._merge, map(list, batched(runs, _RUNS_PER_CALL)))
        )
        ids = np.fromiter(chain.from_iterable(encoded_runs), _TOKEN_ID_DTYPE)
        id_bounds = lengths_to_bounds(self._vocabulary.token_bytes[ids]).searchsorted(
            bounds
        )
        return binary_array(ids, id_bounds)


def _values(array: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list. Several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()
