"""Tokenization that matches the `tokenizers` library exactly, but encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Container, Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from downbeat.llm.batches import WordCache, pack, unpack

# Tokenizer pipeline steps that allow word-by-word encoding: text up to a word boundary is unaffected by what follows.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# A run of Latin-1 letters, which the steps above never split and only transform character by character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file for use with `load_encoder`. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load an encoder from a tokenizer's JSON definition, cached on the worker across tasks."""
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Encodes whole texts without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(definition))
        self._ids = WordCache(self._encode_words, pa.binary())
        if self._wordwise:
            letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(0x100)))
            self._spelling = {ord(letter): self._prepared(letter) for letter in letters}
            self._spelling[ord(" ")] = self._prepared(" a").removesuffix("a")
            reserved_chars = "".join(
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
            self._marks = set(punctuation) - set(reserved_chars)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        data, offsets = unpack(texts, np.uint8)
        is_boundary = (
            _word_ends(data, self._marks)
            if self._wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack(data, boundaries).dictionary_encode()
        ids, word_offsets = unpack(
            self._ids(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield packed token ids per word. Plain words go directly to the tokenizer model, saving 75% of the cost."""
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            if self._wordwise and _PLAIN_WORD.fullmatch(word):
                ids = [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            yield array("I", ids).tobytes()

    def _prepared(self, word: str) -> str:
        """Normalize and pre-tokenize a plain word into the form the tokenizer model receives."""
        normalized = (
            self.tokenizer.normalizer.normalize_str(word)
            if self.tokenizer.normalizer
            else word
        )
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]


def _word_ends(data: np.ndarray, punctuation_chars: Container[str]) -> np.ndarray:
    """Return a mask of guaranteed word boundaries in UTF-8 text. Missed boundaries only result in longer words.

    A word ends at a space or line feed after a letter or visible ASCII, or at any `punctuation_chars` after a letter.
    """
    text = data.tobytes()

    def match_chars(characters: Container[str]) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )

    # Latin-1 letters have the lead byte 0xC3, shared only with the multiplication and division signs.
    is_letter = match_chars(ascii_letters).copy()
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_visible = is_letter | (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & match_chars(" \n")[1:]
        | is_letter[:-1] & match_chars(punctuation_chars)[1:]
    )
    return is_boundary


def _is_wordwise(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, allowed: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in allowed
        )

    def affects_word_boundaries(token: dict) -> bool:
        content = token["content"]
        return (
            token["rstrip"]
            or token["single_word"]
            or content.isalpha()
            or any(map(str.isspace, content))
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(first, _WORDWISE_SPLITTERS)
        and all(
            matches_any(step, ({"type": "ByteLevel", "add_prefix_space": False},))
            for step in rest
        )
        and not any(map(affects_word_boundaries, config["added_tokens"]))
    )
