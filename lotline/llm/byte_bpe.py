"""Text tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The byte-level pre-tokenization regex, and the bytes that map to themselves in tokenizer files.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Check whether the spec is byte-level BPE with no extra options and token IDs that increase in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        spec["normalizer"],
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding:
    unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable_bytes)}
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer that is broadcast to the executors, so its file only needs to exist on the driver.

    Plain byte-level BPE uses ``tiktoken``, which produces the same IDs five times as fast.
    """

    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load and broadcast a tokenizer file, with truncation and padding disabled."""
        spec = json.loads(Path(path).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        return cls(spark.sparkContext.broadcast(json.dumps(spec)))

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self.content.value)

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        spec = json.loads(self.content.value)
        return _to_tiktoken_encoding(spec) if _is_plain_byte_bpe(spec) else None

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs of the full text, without adding special tokens."""
        if self._fast is not None:
            # tiktoken's regex engine fails on a run of a million spaces; fall back to the general tokenizer.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )
