"""Load public tokenizer files through one interface to tokenizers, SentencePiece and tiktoken."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np

# GPT-2's pre-tokenization regex. tiktoken rank files do not include their pattern.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """``encode`` maps texts to token ids without adding special tokens. ``byte_tokens`` returns a
    mask of the byte-fallback ids, which encode characters missing from the vocabulary.
    """

    encode: Callable[[list[str]], list[list[int]]]
    byte_tokens: Callable[[], np.ndarray]
    adds_leading_space: bool = False
    special_strings: tuple[str, ...] = ()


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. Serialized with the job, so executors need no copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a .json, .model or .tiktoken file from ``folder`` (default ``$TOKENIZER_DIR``)."""
        if Path(name).suffix not in _LOADERS:
            raise ValueError(
                f"{name} is none of the known formats: {', '.join(_LOADERS)}"
            )
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def load(self) -> Tokenizer:
        return _LOADERS[Path(self.name).suffix](self.content)


def extract_whole_words(vocabulary: Vocabulary) -> list[str]:
    """Return the word-initial pieces of three or more lowercase ASCII letters in a .model file.
    SentencePiece learns its pieces from frequent strings, so these are common words and stems.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    pieces = map(processor.id_to_piece, range(len(processor)))
    return [piece[1:] for piece in pieces if re.fullmatch("▁[a-z]{3,}", piece)]


def _load_json(content: bytes) -> Tokenizer:
    import tokenizers

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in hf_tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def byte_token_mask() -> np.ndarray:
        single_token_ids = [
            [token_id] for token_id in range(hf_tokenizer.get_vocab_size())
        ]
        return _contains_partial_character(hf_tokenizer.decode_batch(single_token_ids))

    special_tokens = tuple(
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    )
    return Tokenizer(encode, byte_token_mask, special_strings=special_tokens)


def _load_sentencepiece(content: bytes) -> Tokenizer:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Tokenizer(
        lambda texts: processor.encode(texts, num_threads=1),
        lambda: np.array(
            [processor.is_byte(token_id) for token_id in range(len(processor))]
        ),
        adds_leading_space=True,
    )


def _load_tiktoken(content: bytes) -> Tokenizer:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def byte_token_mask() -> np.ndarray:
        decoded_tokens = {
            rank: token.decode(errors="replace") for token, rank in ranks.items()
        }
        return _contains_partial_character(
            [decoded_tokens.get(i, "") for i in range(encoding.n_vocab)]
        )

    return Tokenizer(
        lambda texts: list(map(encoding.encode_ordinary, texts)), byte_token_mask
    )


def _contains_partial_character(decoded_tokens: list[str]) -> np.ndarray:
    return np.array(["\N{REPLACEMENT CHARACTER}" in token for token in decoded_tokens])


_LOADERS = {
    ".json": _load_json,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}
