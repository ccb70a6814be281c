"""Loaders for public tokenizer formats: Hugging Face ``.json``, SentencePiece ``.model`` and ``.tiktoken`` ranks."""

import base64
import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np

LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}

# The pre-tokenization pattern that byte-level BPE rank files were trained with.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A loaded tokenizer. ``encode`` does not add special tokens, truncate or pad.

    ``word_prefix`` makes a standalone word encode as it would in running text. ``splits_at_spaces`` guarantees that
    splitting a text at the start of a whitespace run does not change its tokens.
    """

    encode: Callable[[str], list[int]]
    is_fallback: Callable[[int], bool]
    n_ids: int
    word_prefix: str
    splits_at_spaces: bool

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the ids that represent raw bytes or the unknown token, not whole characters."""
        return np.fromiter(map(self.is_fallback, range(self.n_ids)), bool)


@dataclass(frozen=True)
class VocabularyFile:
    """A tokenizer file held in memory, so that executors do not need a local copy."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "VocabularyFile":
        """Read a local file. A bare filename is resolved against the ``TOKENIZER_DIR`` environment variable."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ.get("TOKENIZER_DIR", ""), path)
        )
        if file.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file ends in one of {', '.join(LIBRARY_BY_EXTENSION)}; {path} does not."
            )
        return cls(LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest that changes with the file content or the tokenizer library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()


def load_tokenizer(library: str, content: bytes) -> Tokenizer:
    """Load a tokenizer from a ``VocabularyFile``'s fields. Each library is imported lazily, only when needed."""
    return {
        "tokenizers": _load_huggingface,
        "sentencepiece": _load_sentencepiece,
        "tiktoken": _load_tiktoken,
    }[library](content)


def _load_huggingface(content: bytes) -> Tokenizer:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    config = json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_whitespace_tokens = any(
        t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
        for t in config["added_tokens"]
    )
    return Tokenizer(
        encode=lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        is_fallback=lambda token: "\N{REPLACEMENT CHARACTER}"
        in tokenizer.decode([token]),
        n_ids=tokenizer.get_vocab_size(),
        word_prefix=" ",
        splits_at_spaces=is_byte_level
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or has_whitespace_tokens
        ),
    )


def _load_sentencepiece(content: bytes) -> Tokenizer:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Tokenizer(
        encode=processor.encode,
        is_fallback=lambda token: processor.is_byte(token)
        or processor.is_unknown(token),
        n_ids=processor.get_piece_size(),
        word_prefix="",
        splits_at_spaces=False,
    )


def _load_tiktoken(content: bytes) -> Tokenizer:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return Tokenizer(
        encode=encoding.encode_ordinary,
        is_fallback=lambda token: "\N{REPLACEMENT CHARACTER}"
        in encoding.decode([token]),
        n_ids=encoding.n_vocab,
        word_prefix=" ",
        splits_at_spaces=True,
    )
