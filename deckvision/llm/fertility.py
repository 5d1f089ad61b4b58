"""Text quality filtering based on tokenizer fertility.

Public vocabularies are trained on natural text, so they produce more tokens for junk, use byte
fallback for broken encodings, and emit repeated tokens for templated text. Metrics are computed for
each text and vocabulary, then checked against the accepted range (band) for its language or script.
"""

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    percentile,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from deckvision.llm import rows
from deckvision.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    mix64,
    span_hashes,
    sums,
)
from deckvision.llm.batches import (
    StringCache,
    Words,
    rebatch_by_bytes,
    byte_view,
    expand_words,
    lists,
    to_struct_array,
)
from deckvision.llm.staging import store
from deckvision.llm.vocabularies import Vocabulary
from deckvision.runtime import map_batches

SYMBOLS = b"#*$%&|<>"
SCRIPTS = (
    "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han"
).split()

# Entropy is computed over windows of this many tokens so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 128

# Minimum distance from the median to the band edge, per metric. Intended for low-variance groups;
# a minimum larger than a language's actual spread would let junk through.
MIN_BAND_MARGINS = {
    "chars_per_token": 0.4,
    "byte_fallback_share": 0.05,
    "token_entropy": 0.05,
}

# MinHash settings for near-duplicate detection: words per shingle and number of hash functions.
SHINGLE_WORDS, MIN_HASHES = 5, 4

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = (
    "doc_id long, lang string, digest long, min_hashes array<long>, script string, "
    f"{', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, "
    f"fertility array<struct<{', '.join(f'{name}: double' for name in MIN_BAND_MARGINS)}>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the fertility bands.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_pct`` percent of its words are in repeated 3-word windows.

    A band extends ``band_spreads`` interquartile ranges on either side of the median of the
    deduplicated texts that pass the base rules. A language or script needs at least
    ``min_band_docs`` such texts to get its own bands.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    band_spreads: float = 5.0
    min_band_docs: int = 20


def apply_quality_rules(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Apply the base rules and fertility bands to each row of ``docs``.

    Returns the columns of ``compute_text_metrics`` plus base_failed, judged_by, outside_bands (the
    names of the out-of-range metrics) and kept.

    judged_by is the scope of the bands that were applied: 'lang' by default, 'script' if the
    language is null, missing or too rare, and 'corpus' if the script is also too rare. It is null
    only if no text passes the base rules. Null and empty texts fail the base rules, and long texts
    are not truncated. Duplicates and near-duplicates count once towards a band but each get an
    output row, as do rows with null ids. Band edges are inclusive. Other columns are ignored,
    regardless of name. Empty input returns no rows.
    """
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words")
    )
    metrics_df = store(
        compute_text_metrics(docs, vocabularies).withColumn("base_failed", base_failed)
    )
    metric_entries = F.array(
        *(
            struct(
                lit(f"{vocabulary.name}:{metric}").alias("measure"),
                F.col("fertility")[index][metric].alias("value"),
                lit(min_margin).alias("least_reach"),
            )
            for index, vocabulary in enumerate(vocabularies)
            for metric, min_margin in MIN_BAND_MARGINS.items()
        )
    )
    scopes = {"lang": F.col("lang"), "script": F.col("script"), "corpus": lit("")}
    bands_df = store(_bands(metrics_df, scopes, metric_entries, rules))
    joined_df = metrics_df
    for scope in ("lang", "script"):
        scope_bands_df = (
            bands_df.where(F.col("scope") == scope)
            .drop("scope")
            .toDF(scope, f"{scope}_bands")
        )
        joined_df = joined_df.join(scope_bands_df, scope, "left")
    corpus_bands = bands_df.where("scope = 'corpus'").select("bands").scalar()
    joined_df = joined_df.withColumn("corpus_bands", corpus_bands)
    judged_by = coalesce(
        *(when(isnotnull(f"{scope}_bands"), scope) for scope in scopes)
    )

    def is_outlier(entry: Column) -> Column:
        band = coalesce(*(f"{scope}_bands" for scope in scopes))[entry["measure"]]
        return ~entry["value"].between(band["low"], band["high"])

    outlier_metrics = transform(
        F.filter(metric_entries, is_outlier), lambda entry: entry["measure"]
    )
    return joined_df.select(
        *metrics_df.columns,
        judged_by.alias("judged_by"),
        outlier_metrics.alias("outside_bands"),
    ).withColumn("kept", ~F.col("base_failed") & (size("outside_bands") == 0))


def _deduplicate_texts(metrics_df: DataFrame) -> DataFrame:
    """Keep one text per group of duplicates and near-duplicates within a language.

    Deduplicates on each MinHash value in turn. A text with a shingle similarity of 0.8 to its group
    is missed by all of the hashes about once in 600 times.
    """
    columns = ["digest", "lang", "script", "min_hashes", "fertility"]
    for hash_index in range(MIN_HASHES):
        by_hash = metrics_df.groupBy("lang", F.col("min_hashes")[hash_index])
        metrics_df = by_hash.agg(F.min(struct(*columns)).alias("one")).select("one.*")
    return metrics_df


def _bands(
    metrics_df: DataFrame,
    scopes: dict[str, Column],
    metric_entries: Column,
    rules: QualityRules,
) -> DataFrame:
    """Return (scope, name, bands), where bands maps each metric to its (low, high) bounds.

    Quartiles are computed from a histogram of all values with a bin width of 0.001, so the largest
    language is aggregated across many tasks and the result is independent of row order. Texts are
    deduplicated first; otherwise a heavily duplicated text would become a quartile and shift the
    band to include itself.
    """
    scope_keys = (
        struct(lit(scope).alias("scope"), col.alias("name"))
        for scope, col in scopes.items()
    )
    group_cols = ["scope", "name", "measure", "least_reach"]
    histogram_df = (
        _deduplicate_texts(metrics_df.where(~F.col("base_failed")))
        .select(inline(F.array(*scope_keys)), "fertility")
        .where(F.col("name").isNotNull())
        .select("scope", "name", inline(metric_entries))
        .groupBy(*group_cols, F.round("value", 3).alias("value"))
        .count()
    )
    quartiles_df = histogram_df.groupBy(*group_cols).agg(
        percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("n_docs"),
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    margin = greatest((q3 - q1) * rules.band_spreads, "least_reach")
    band = struct((median - margin).alias("low"), (median + margin).alias("high"))
    return (
        quartiles_df.where(
            (F.col("n_docs") >= rules.min_band_docs) | (F.col("scope") == "corpus")
        )
        .groupBy("scope", "name")
        .agg(map_from_entries(collect_list(struct("measure", band))).alias("bands"))
    )


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Compute metrics over the full text of each row of ``docs``, without a shuffle.

    Words are split on ASCII whitespace. The output has doc_id, lang, digest (a 64-bit hash of the
    text), min_hashes, the dominant script, and:

    - n_words, n_symbols: word and symbol counts.
    - word_chars: number of code points in words.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words in 3-word windows that occur more than once.
    - fertility: one entry per vocabulary. Each word is encoded as if preceded by a space, and
      token_entropy ranges from 0 (a single repeated token) to 1 (no repeats within a window).
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    lang = F.col("lang") if "lang" in docs.columns else lit(None)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            texts = batch["text"]
            words = Words.of(texts)
            counts = _base_counts(texts, words)
            per_vocab = [
                _fertility_metrics(words, counts["word_chars"], vocab)
                for vocab in vocabularies
            ]
            fields = {
                name: np.stack([metrics[name] for metrics in per_vocab], 1).ravel()
                for name in per_vocab[0]
            }
            fertility = lists(
                to_struct_array(**fields), np.arange(len(batch) + 1) * len(per_vocab)
            )
            columns = {name: batch[name] for name in ("doc_id", "lang", "digest")}
            columns["min_hashes"] = _min_hashes(words, batch["digest"].to_numpy())
            script = pa.array(_detect_dominant_scripts(texts), texts.type)
            yield pa.record_batch(
                columns | {"script": script} | counts | {"fertility": fertility}
            )

    texts_df = docs.select(
        rows.doc_id(), lang.cast("string").alias("lang"), rows.body().alias("text")
    )
    return map_batches(
        texts_df.withColumn("digest", xxhash64("text")),
        compute_metrics,
        _METRICS_SCHEMA,
    )


def _min_hashes(words: Words, digests: np.ndarray) -> pa.Array:
    """Return each text's MinHash signature, using its digest if it is too short for a shingle."""
    data, offsets = byte_view(words.distinct)
    word_hashes = span_hashes(data, offsets[:-1], offsets[1:])[words.codes]
    n_shingles = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    shingle_hashes = rolling_hashes(word_hashes, SHINGLE_WORDS)[
        concat_ranges(words.offsets[:-1], n_shingles)
    ]
    signatures = np.repeat(digests[:, None], MIN_HASHES, axis=1)
    for column in signatures.T:
        shingle_hashes = mix64(shingle_hashes)
        min_hashes = np.minimum.reduceat(
            shingle_hashes, lengths_to_offsets(n_shingles)[:-1][n_shingles > 0]
        )
        column[n_shingles > 0] = min_hashes.view(np.int64)
    return lists(signatures.ravel(), np.arange(len(signatures) + 1) * MIN_HASHES)


def _base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    nonblank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in raw_texts
    )
    return {
        "n_words": words.counts,
        "word_chars": sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines]
        ),
        "n_repeat_words": sums(_is_in_repeated_window(words, 3), words.offsets),
    }


def _is_in_repeated_window(words: Words, window_size: int) -> np.ndarray:
    n_windows = np.maximum(words.counts - window_size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    window_codes = owners(n_windows)
    for offset in range(window_size):
        window_codes = pd.factorize(
            window_codes * len(words.distinct) + words.codes[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(window_size)] = True
    return is_repeated


def _fertility_metrics(
    words: Words, n_chars: np.ndarray, vocabulary: Vocabulary
) -> dict[str, np.ndarray]:
    encode, is_byte = _build_word_encoder(vocabulary)
    tokens, offsets = expand_words(words, encode(words.distinct), np.int32)
    n_tokens = np.maximum(np.diff(offsets), 1)
    n_byte_tokens = np.diff(np.searchsorted(np.flatnonzero(is_byte[tokens]), offsets))
    return {
        "chars_per_token": n_chars / n_tokens,
        "byte_fallback_share": n_byte_tokens / n_tokens,
        "token_entropy": _normalized_entropy(tokens, np.diff(offsets)),
    }


def _normalized_entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return each text's windowed token entropy, normalized by the maximum for its window sizes."""
    n_windows = -(-n_tokens // ENTROPY_WINDOW_TOKENS)
    text_idx = owners(n_windows)
    sizes = np.minimum(
        n_tokens[text_idx] - concat_ranges(0, n_windows) * ENTROPY_WINDOW_TOKENS,
        ENTROPY_WINDOW_TOKENS,
    )
    # Padding sorts last, so the mask is still valid after each row is sorted.
    is_token = np.arange(ENTROPY_WINDOW_TOKENS) < sizes[:, None]
    padded_windows = np.full(is_token.shape, np.iinfo(np.int32).max, np.int32)
    padded_windows[is_token] = tokens
    window_idx = owners(sizes)
    run_bounds = run_offsets(window_idx, np.sort(padded_windows, axis=1)[is_token])
    n = np.arange(ENTROPY_WINDOW_TOKENS + 1)
    n_log_n = n * np.log2(np.maximum(n, 1))
    redundancy = np.bincount(
        text_idx[window_idx[run_bounds[:-1]]],
        n_log_n[np.diff(run_bounds)],
        len(n_tokens),
    )
    return 1 - redundancy / np.maximum(
        np.bincount(text_idx, n_log_n[sizes], len(n_tokens)), 1
    )


@lru_cache(maxsize=4)
def _build_word_encoder(vocabulary: Vocabulary) -> tuple[StringCache, np.ndarray]:
    tokenizer = vocabulary.load()
    prefix = "" if tokenizer.adds_leading_space else " "

    def encode(words: list[str]) -> list[bytes]:
        return [
            array("i", ids).tobytes()
            for ids in tokenizer.encode([prefix + w for w in words])
        ]

    return StringCache(encode), tokenizer.byte_tokens()


def _detect_dominant_scripts(texts: pa.Array) -> list[str]:
    """Return the script with the most letters in each text, breaking ties by list order.

    Scripts not in ``SCRIPTS`` are grouped as 'Other', which is also used for texts without letters.
    """
    names = ["Other", *SCRIPTS]
    strings = texts.to_pylist()
    script_codes = _build_script_table()[
        np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    ]
    codes_per_text = np.split(
        script_codes, lengths_to_offsets(np.array(list(map(len, strings))))[1:-1]
    )
    return [
        names[np.bincount(codes, minlength=2)[1:].argmax()] for codes in codes_per_text
    ]


@cache
def _build_script_table() -> np.ndarray:
    """Build a code point lookup table: 0 for non-letters, 1 for other scripts, 2+ for ``SCRIPTS``."""
    planes_with_letters = "".join(map(chr, range(0x32400)))
    table = np.zeros(0x110000, np.uint8)
    for code, name in enumerate(["Letter", *SCRIPTS], 1):
        for match in regex.finditer(rf"\p{{{name}}}+", planes_with_letters):
            table[match.start() : match.end()] = code
    return table
