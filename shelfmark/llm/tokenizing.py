"""A common interface to pretrained tiktoken, Hugging Face and SentencePiece tokenizers."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE, which rank files don't store. These tokenizers also
# split off the last character of a whitespace run; `_pieces` does that faster than a lookahead.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)


class Tokenizer(NamedTuple):
    """A loaded tokenizer. `encode` treats special tokens as plain text. All IDs are below `size`."""

    encode: Callable[[str], np.ndarray | list[int]]
    decode: Callable[[list[int]], str]
    end_id: int
    size: int


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `.tiktoken`, `.json` or `.model` file, so executors don't need a local copy."""

    suffix: str
    content: bytes
    end_token: str = "<|endoftext|>"

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a vocabulary file, defaulting to the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file.name} ends in none of {', '.join(_LOADERS)}.")
        return cls(file.suffix, file.read_bytes())

    def load(self) -> Tokenizer:
        """Build the tokenizer. Only the library for this format has to be installed."""
        return _LOADERS[self.suffix](self)


def _load_tiktoken(vocabulary: Vocabulary) -> Tokenizer:
    import tiktoken

    entries = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    end_id = max(ranks.values()) + 1
    special_tokens = {vocabulary.end_token: end_id}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode(text: str) -> np.ndarray:
        ids = [
            encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _pieces(text)
        ]
        return np.concatenate(ids)

    return Tokenizer(encode, encoding.decode, end_id, end_id + 1)


def _pieces(text: str) -> list[str]:
    split_points = [match.start() + 1 for match in regex.finditer(r"\s\s\S", text)]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def _load_huggingface(vocabulary: Vocabulary) -> Tokenizer:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    end_id = model.token_to_id(vocabulary.end_token)
    if end_id is None:
        raise ValueError(f"The vocabulary has no token {vocabulary.end_token}.")

    def encode(text: str) -> list[int]:
        return model.encode(text, add_special_tokens=False).ids

    return Tokenizer(encode, model.decode, end_id, model.get_vocab_size())


def _load_sentencepiece(vocabulary: Vocabulary) -> Tokenizer:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    return Tokenizer(model.encode, model.decode, model.eos_id(), model.vocab_size())


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
