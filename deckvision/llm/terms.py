"""Convert texts to sequences of hashed terms for case- and punctuation-insensitive comparison."""

import unicodedata

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_digest

from deckvision.llm.batches import StringCache, Words, expand_words

STEM_LETTERS = 5

# Scripts that are written without spaces; each of their characters is a term.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TERM_PATTERN = regex.compile(
    rf"[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]",
    regex.VERSION1,
)


def extract_terms(text: str) -> list[str]:
    """Return the runs of letters and digits in ``text``, NFKC-normalized and case-folded."""
    if text.isascii() and text.isalnum():
        return [text.lower()]
    return _TERM_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one (stem hash, term hash) row per term, and each text's offset into those rows."""
    words = Words.of(texts)
    hashes, offsets = expand_words(words, _word_hash_cache(words.distinct), np.uint64)
    return hashes.reshape(-1, 2), offsets // 2


def _hash_word(word: str) -> bytes:
    return b"".join(
        [
            xxh3_64_digest(term[:STEM_LETTERS].encode(), 1)
            + xxh3_64_digest(term.encode())
            for term in extract_terms(word)
        ]
    )


# Keep the cache small: rehashing a word is cheap, and a worker retains the cache across jobs.
_word_hash_cache = StringCache(
    lambda words: list(map(_hash_word, words)), max_entries=150_000
)
