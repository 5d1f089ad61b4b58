"""Compression-based toxicity scoring.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a
document is compressed with both, and its margin is the number of bytes the toxic dictionary saves
over the ordinary one. Two logistic calibration curves, fitted on out-of-fold margins, convert
margins to probabilities: one for the whole text and one for its highest-margin window. The score is
the larger of the two, so surrounding ordinary text cannot dilute a window that is toxic by itself.

The two classes differ in only a few words, and on raw text that signal is lost in the random
differences between two dictionaries. Terms that both classes use at similar rates are therefore
removed from the training texts, and every stem and word is encoded as an eight-byte hash, so that
a match covers a whole stem, word or phrase.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from deckvision.llm import rows
from deckvision.llm.arrays import owners, rolling_hashes
from deckvision.llm.batches import rebatch_by_bytes, make_text_udf
from deckvision.llm.staging import Stage, workspace
from deckvision.llm.terms import hash_terms
from deckvision.runtime import map_batches

# Sliding window size in terms. Consecutive windows overlap by half.
WINDOW_TERMS = 128
DICTIONARY_BYTES = 2**16

# Cross-validation folds. Dictionaries are trained once per held-out fold, then on the full sample.
NUM_FOLDS = 5

# A stem or word is discriminative for a class if it is this many times more frequent there and its
# likelihood-ratio statistic reaches a threshold (p < 0.0002, 0.001 or 0.01). Small label sets
# cannot give strong evidence, so the threshold is selected by cross-validation.
MIN_FREQUENCY_RATIO = 8
EVIDENCE_LEVELS = (14, 11, 7)

# Makes every window compressible; otherwise zstandard would store it uncompressed.
_PADDING = bytes(96)

# The intercept and slope of a logistic curve.
CalibrationCurve = tuple[float, float]

# The (toxic, ordinary) dictionary pair for each held-out fold.
_Dictionaries = list[tuple[bytes, bytes]]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries of at most ``DICTIONARY_BYTES``, and one calibration curve per margin."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    curves: tuple[CalibrationCurve, CalibrationCurve]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based on all of its windows."""

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = _compression_margins(
                _encode_texts(texts), self.toxic_dictionary, self.ordinary_dictionary
            )
            return pa.array(_probabilities(margins, self.curves))

        return make_text_udf(score_batch, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row of ``docs``, without a shuffle. Only the text is scored.

    Null and empty texts score the same as any text with zero margin, and long texts are not
    truncated. Duplicate rows and null ids pass through unchanged. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    return docs.select(rows.doc_id(), model.score(rows.body()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns. A score
    equal to the threshold counts as toxic."""
    return docs.where(model.score(rows.body()) < threshold)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6000
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic).

    Up to ``max_examples`` whole texts per class are sampled by id hash. Null labels are ignored,
    and an id with conflicting labels counts as toxic. If either class has no examples, the
    dictionaries are empty and every text scores the smoothed proportion of toxic labels.
    """
    valid_labels_df = (
        labels.select(rows.doc_id(), col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(rows.doc_id()), "doc_id", "semi")
    )
    with workspace(docs, "toxicity") as stage:
        staged_labels_df = stage(valid_labels_df)
        class_counts = {0: 0, 1: 0} | dict(
            staged_labels_df.groupBy("toxic").count().collect()
        )
        if not all(class_counts.values()):
            prior_curve = np.log((class_counts[1] + 0.5) / (class_counts[0] + 1)), 0.0
            return ToxicityModel(b"", b"", (prior_curve, prior_curve))
        examples_df = stage(_sample_examples(docs, staged_labels_df, max_examples))
        dicts_by_level = _train_dictionaries(
            examples_df, _collect_discriminative_terms(examples_df, stage)
        )
        is_toxic, margins = _out_of_fold_margins(examples_df, dicts_by_level)
    # Reweight the examples to correct for the classes' different sampling rates.
    weights = np.where(
        is_toxic, class_counts[1] / is_toxic.sum(), class_counts[0] / (~is_toxic).sum()
    )
    curves, losses = zip(
        *(
            _calibrate(level_margins, is_toxic, weights / weights.mean())
            for level_margins in margins
        )
    )
    best_idx = np.argmin(losses)
    return ToxicityModel(*dicts_by_level[best_idx][NUM_FOLDS], curves[best_idx])


def _sample_examples(
    docs: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    hashed_df = labels_df.withColumn("draw", xxhash64("doc_id"))
    ordinary_df, toxic_df = (
        hashed_df.where(col("toxic") == label).orderBy("draw").limit(max_examples)
        for label in (0, 1)
    )
    return (
        docs.select(rows.doc_id(), rows.body().alias("text"))
        .join(broadcast(ordinary_df.union(toxic_df)), "doc_id")
        .groupBy("toxic", "draw", pmod("draw", lit(NUM_FOLDS)).alias("fold"))
        .agg(F.max("text").alias("text"))
    )


def _encode_texts(texts: pa.Array) -> list[np.ndarray]:
    terms, offsets = hash_terms(texts)
    return np.split(terms, offsets[1:])[:-1]


def _term_occurrences(examples_df: DataFrame) -> DataFrame:
    """Return (code, toxic, fold) rows for the stem and the word of each term occurrence.

    Occurrences are deduplicated within each text, then across texts by their neighbouring words.
    Otherwise the rare words of a heavily duplicated text would look discriminative.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            terms, offsets = hash_terms(batch["text"])
            text_idx = owners(np.diff(offsets))
            first_idx = np.flatnonzero(
                ~pd.Index(terms[:, 1] + text_idx.view(np.uint64)).duplicated()
            )
            contexts = rolling_hashes(np.insert(terms[:, 1], offsets, 0), 3)[
                first_idx + text_idx[first_idx]
            ]
            hashes = {
                "stem": terms[first_idx, 0],
                "word": terms[first_idx, 1],
                "context": contexts,
            }
            yield pa.record_batch(
                {
                    name: batch[name].take(text_idx[first_idx])
                    for name in ("toxic", "draw", "fold")
                }
                | {name: values.view(np.int64) for name, values in hashes.items()}
            )

    schema = "toxic int, draw long, fold long, stem long, word long, context long"
    return (
        map_batches(examples_df, extract_occurrences, schema)
        .groupBy("stem", "word", "context")
        .agg(*(min_by(name, "draw").alias(name) for name in ("toxic", "fold")))
        .select(explode(array("stem", "word")).alias("code"), "toxic", "fold")
    )


def _collect_discriminative_terms(examples_df: DataFrame, stage: Stage) -> pd.DataFrame:
    """Return (left_out, toxic, code, evidence) for the discriminative terms per held-out fold.

    All rows are collected to the driver: the sample is bounded, and the trainer selects from them.
    """

    def count_excluding_fold(fold: int) -> Column:
        counts = (
            count_if(expr(f"fold <> {fold} AND toxic = {label}")) for label in (0, 1)
        )
        return array(*counts)

    counts_by_fold = array(*map(count_excluding_fold, range(NUM_FOLDS + 1))).alias(
        "by_fold"
    )
    counts_df = stage(
        _term_occurrences(examples_df).groupBy("code").agg(counts_by_fold)
    )
    counts_df = counts_df.select("code", posexplode("by_fold").alias("left_out", "n"))
    n_ordinary, n_toxic = col("n")[0], col("n")[1]
    priors_df = counts_df.groupBy("left_out").agg(
        (F.sum(n_toxic) + 1) / (F.sum(n_ordinary + n_toxic) + 2)
    )
    toxic_prior = lit([value for _, value in sorted(priors_df.collect())])[
        col("left_out")
    ]

    def g_test_term(observed: Column, prior: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / (n_ordinary + n_toxic) / prior)
        )

    g_statistic = 2 * sum(
        map(
            zeroifnull,
            (
                g_test_term(n_toxic, toxic_prior),
                g_test_term(n_ordinary, 1 - toxic_prior),
            ),
        )
    )
    rates = n_toxic / toxic_prior, n_ordinary / (1 - toxic_prior)
    dominant_label = (rates[0] > rates[1]).cast("int")
    return (
        counts_df.where(greatest(*rates) > MIN_FREQUENCY_RATIO * least(*rates))
        .where(g_statistic >= min(EVIDENCE_LEVELS))
        .select(
            "left_out",
            dominant_label.alias("toxic"),
            "code",
            g_statistic.alias("evidence"),
        )
        .toArrow()
        .to_pandas()
    )


def _train_dictionaries(
    examples_df: DataFrame, terms_pdf: pd.DataFrame
) -> list[_Dictionaries]:
    """Train the dictionaries for each threshold in ``EVIDENCE_LEVELS``."""
    candidate_codes = pd.Index(terms_pdf["code"].unique())

    def filter_codes(texts: pa.Array) -> pa.Array:
        codes_by_text = (terms.ravel().view(np.int64) for terms in _encode_texts(texts))
        filtered = [
            pd.unique(codes[candidate_codes.get_indexer(codes) >= 0])
            for codes in codes_by_text
        ]
        return pa.array(filtered, pa.list_(pa.int64()))

    codes_col = make_text_udf(filter_codes, "array<long>")("text").alias("codes")
    example_rows = sorted(
        examples_df.select("draw", "toxic", "fold", codes_col).collect()
    )

    def train(level: float, held_out: int, label: int) -> bytes:
        significant = terms_pdf[terms_pdf["evidence"] >= level]
        class_codes = set(
            significant["code"][
                (significant["left_out"] == held_out) & (significant["toxic"] == label)
            ]
        )
        train_codes = (
            row.codes
            for row in example_rows
            if row.toxic == label and row.fold != held_out
        )
        serialized = (
            np.array([c for c in codes if c in class_codes], np.int64).tobytes()
            for codes in train_codes
        )
        samples = list(filter(None, serialized))
        try:
            return zstandard.train_dictionary(
                DICTIONARY_BYTES, samples, k=64, d=8
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails with too few samples, so use the raw samples as the dictionary.
            return b"".join(samples)[-DICTIONARY_BYTES:]

    return [
        [
            (train(level, held_out, 1), train(level, held_out, 0))
            for held_out in range(NUM_FOLDS + 1)
        ]
        for level in EVIDENCE_LEVELS
    ]


def _out_of_fold_margins(
    examples_df: DataFrame, dicts_by_level: list[_Dictionaries]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return whether each example is toxic and, for each evidence level, the examples' margins
    under the dictionaries trained without their fold."""

    def compute_margins(texts: pa.Array, folds: pa.Array) -> pa.Array:
        encoded_texts = _encode_texts(texts)
        margins = np.zeros((len(texts), 2 * len(dicts_by_level)))
        for fold in range(NUM_FOLDS):
            fold_idx = np.flatnonzero(folds.to_numpy() == fold)
            held_out_texts = [encoded_texts[row] for row in fold_idx]
            margins[fold_idx] = np.hstack(
                [
                    _compression_margins(held_out_texts, *by_fold[fold])
                    for by_fold in dicts_by_level
                ]
            )
        return pa.array(margins.tolist(), pa.list_(pa.float64()))

    margins_col = make_text_udf(compute_margins, "array<double>")("text", "fold")
    _, labels, margins = zip(
        *sorted(examples_df.select("draw", "toxic", margins_col).collect())
    )
    return np.array(labels) == 1, np.hsplit(np.array(margins), len(dicts_by_level))


def _compression_margins(
    encoded_texts: Sequence[np.ndarray], toxic_dict: bytes, ordinary_dict: bytes
) -> np.ndarray:
    """Return two log-scaled (arcsinh) margins per text: the maximum over its windows, and that
    maximum plus the mean over its windows.

    The first detects a short toxic passage in a long text; the second detects sparse insults.
    """
    compress_toxic = _build_compressor(toxic_dict).compress
    compress_ordinary = _build_compressor(ordinary_dict).compress
    stride = WINDOW_TERMS // 2
    margin_stats = np.zeros((len(encoded_texts), 2))
    for row, terms in enumerate(encoded_texts):
        windows = (
            terms[start : start + WINDOW_TERMS].tobytes() + _PADDING
            for start in range(0, max(len(terms) - stride, 1), stride)
        )
        margins = [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in windows
        ]
        margin_stats[row] = max(margins), sum(margins) / len(margins)
    return np.arcsinh(margin_stats / 8).cumsum(axis=1)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Load the dictionary as raw content, since its entropy tables would add noise to margins."""
    raw_dict = zstandard.ZstdCompressionDict(
        b"\xff" * 8 + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        search_log=4,
        min_match=6,
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _probabilities(
    margins: np.ndarray, curves: Sequence[CalibrationCurve]
) -> np.ndarray:
    intercepts, slopes = np.transpose(curves)
    return _sigmoid(intercepts + slopes * margins).max(axis=1)


def _calibrate(
    margins: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[tuple[CalibrationCurve, CalibrationCurve], float]:
    """Fit a calibration curve to each margin; return both curves and the weighted log loss."""
    curves = tuple(
        _fit_logistic(column, targets, sample_weights) for column in margins.T
    )
    probs = _probabilities(margins, curves)
    return curves, -sample_weights @ np.log(
        np.where(targets, probs, 1 - probs).clip(1e-12)
    )


def _fit_logistic(
    margins: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> CalibrationCurve:
    """Fit the intercept and slope with Newton's method. A small L2 penalty keeps them finite when
    the classes are perfectly separable."""
    features = np.column_stack([np.ones(len(margins)), margins])
    coefs, penalty = np.zeros(2), 0.1 * np.eye(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (probs - targets)) + penalty @ coefs
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return tuple(coefs.tolist())
