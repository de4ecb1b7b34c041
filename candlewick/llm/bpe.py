"""Byte-level BPE encoding and decoding with a vocabulary in the ``tokenizer.json`` format.

Text is pre-tokenized into words, and each word's bytes are merged pair by pair, lowest rank first.
Symbols are kept in a doubly linked list and candidate merges in a priority queue, so a word of n
bytes takes O(n log n) in the worst case. Documents are independent, so no shuffle is needed.
"""

import json
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from candlewick.llm.tasks import with_mapped_column

# Byte-level BPE pre-tokenizer regex, with placeholders for the letter (L) and digit (N) classes.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits newer than Unicode 16. The tokenizers library splits them off as symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479
"""
_NEWER_CODE_POINTS_PATTERN = (
    "["
    + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)
    + "]"
)
# Bytes that map to themselves in a vocabulary file. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Limits for the per-task cache of encoded words.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_NO_SYMBOL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id tables, merges, and verbatim added tokens.

    ``ranks[left][right]`` is the rank of a merge, and ``merged_ids[rank]`` is the resulting id.
    """

    pieces: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local file, ignoring its truncation, padding and post-processing settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(spec)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(non_printable)
        }

        token_to_id = spec["model"]["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pieces = {
            token_to_id[token]: bytes(map(char_to_byte.get, token))
            for token in token_to_id.keys() - added.keys()
        }
        pieces |= {token_id: token.encode() for token, token_id in added.items()}
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        ranks = [{} for _ in [*range(max(pieces) + 1), _NO_SYMBOL]]
        for rank, (left, right) in enumerate(merges):
            ranks[token_to_id[left]][token_to_id[right]] = rank
        return cls(
            pieces=[pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            byte_ids=[
                token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
            ],
            ranks=ranks,
            merged_ids=[token_to_id[left + right] for left, right in merges],
            added=added,
        )

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a word and return its token ids. Ties go to the leftmost pair."""
        # The last entry is a sentinel for both ends of the list, at index ``len(word)`` and -1.
        symbols = [*map(self.byte_ids.__getitem__, word), _NO_SYMBOL]
        prev_links = [*range(-1, len(word))]
        next_links = [*range(1, len(word) + 2)]
        ranks, merged_ids = self.ranks, self.merged_ids
        queue = [
            (rank, left)
            for left in range(len(word) - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = next_links[left]
            is_stale = ranks[symbols[left]].get(symbols[right]) != rank
            if is_stale:
                continue
            symbols[left] = merged = merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := ranks[symbols[prev_index]].get(merged)) is not None:
                heappush(queue, (rank, prev_index))
            if (rank := ranks[merged].get(symbols[next_index])) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class _Encoder(dict):
    """Caches each word's token ids as packed 32-bit integers, running BPE on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Three variants of the pre-tokenizer regex, from fastest to most general.
        self.ascii_words = re.compile(
            _PRETOKENIZE_PATTERN.format(L="A-Za-z", N="0-9"), re.ASCII
        )
        self.usual_words = regex.compile(
            _PRETOKENIZE_PATTERN.format(L=r"\p{L}", N=r"\p{N}")
        )
        unicode16_classes = {
            name: rf"[\p{{{name}}}--{_NEWER_CODE_POINTS_PATTERN}]" for name in "LN"
        }
        self.any_words = regex.compile(
            _PRETOKENIZE_PATTERN.format(**unicode16_classes), regex.VERSION1
        )
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.merge(word.encode())
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str, has_newer_code_points: bool) -> np.ndarray:
        pattern = self.any_words if has_newer_code_points else self.usual_words
        pattern = self.ascii_words if text.isascii() else pattern
        packed = []
        for index, part in enumerate(self.added.split(text)):
            if index % 2:
                packed.append(struct.pack("<i", self.vocabulary.added[part]))
            else:
                packed.extend(map(self.__getitem__, pattern.findall(part)))
        return np.frombuffer(b"".join(packed), "<i4")


def _make_encode_fn(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    encoder = _Encoder(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        has_newer_code_points = pc.match_substring_regex(
            texts, _NEWER_CODE_POINTS_PATTERN
        )
        ids = list(
            map(encoder.encode, texts.to_pylist(), has_newer_code_points.to_pylist())
        )
        return pa.array(ids, pa.list_(pa.int32()))

    return encode_batch


def _make_decode_fn(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    pieces = pa.array([*vocabulary.pieces, b""], pa.binary())
    unknown_id = len(vocabulary.pieces)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = pieces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    return decode_batch


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncating or adding special tokens.

    Null and empty texts produce an empty array. A special token that appears literally in a text is
    encoded as its own id. Each input row produces one output row. An existing ``token_ids`` column
    is replaced, and other columns pass through.
    """
    encode_fn = _make_encode_fn(vocabulary)
    return with_mapped_column(
        docs, "text", encode_fn, "token_ids array<int>", costly=True
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, a null array decodes to the empty string, and invalid UTF-8
    becomes U+FFFD. An existing ``decoded`` column is replaced, and other columns pass through.
    """
    return with_mapped_column(
        encoded, "token_ids", _make_decode_fn(vocabulary), "decoded string"
    )


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``round_trips`` (whether decoding restores the text).

    This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    encode_fn = _make_encode_fn(vocabulary)
    decode_fn = _make_decode_fn(vocabulary)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = encode_fn(texts)
        round_trips = pc.equal(decode_fn(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trips"]
        )

    output_schema = "tokens struct<token_ids: array<int>, round_trips: boolean>"
    tokens = with_mapped_column(
        docs.select("doc_id", "text"),
        "text",
        encode_and_verify_batch,
        output_schema,
        costly=True,
    )
    return tokens.select("doc_id", "tokens.*")
