"""Build clean, labelled train, test and validation splits from the raw manifest."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_substr, when

from deckvision.operators.ordering import add_row_index
from deckvision.operators.vocabulary import (
    ClassNames,
    build_sorted_vocab_fast,
    get_sorted_class_names,
    stated_names,
)
from deckvision.presets import (
    CARD_TARGET,
    EXCLUDED_PATH_PATTERNS,
    RANK_TARGET,
    SPLITS,
    SUITS,
    SUIT_TARGET,
    TRAIN,
    Target,
)


def select_split(df: DataFrame, *names: str) -> DataFrame:
    return df.filter(col("split").isin(*names))


def _path_matches(path: Column, pattern: str) -> Column:
    # With (?d), Java's dot matches everything except a line feed, as in most regex dialects.
    return path.rlike(f"(?d){pattern}")


def exclude_paths(
    df: DataFrame, patterns: Iterable[str], split: str | None = None
) -> DataFrame:
    """Drop rows whose path contains a match for any regex, optionally only within one split."""
    is_excluded = lit(False)
    for pattern in patterns:
        is_excluded |= _path_matches(col("path"), pattern)
    return df.filter(
        ~is_excluded if split is None else (col("split") != split) | ~is_excluded
    )


def exclude_classes(df: DataFrame, column: str, codes: Iterable[int]) -> DataFrame:
    """Drop the given classes without renumbering the others."""
    return df.filter(~col(column).isin(list(codes)))


def select_target(manifest_df: DataFrame, label_col: str) -> DataFrame:
    """Project the manifest to ``row_id``, ``split``, ``path`` and ``label_col`` as ``label``."""
    return manifest_df.select("row_id", "data_set", "filepaths", label_col).toDF(
        "row_id", "split", "path", "label"
    )


def fit_class_names(manifest_df: DataFrame, target: Target) -> ClassNames:
    """Fit a target's vocabulary on the whole manifest, before any filtering."""
    if target == RANK_TARGET:
        return get_sorted_class_names(
            manifest_df, "card_type", target.classes + len(target.dropped_codes)
        )
    if target == SUIT_TARGET:
        return ClassNames(SUITS)
    return stated_names(manifest_df, "class_index", "labels", target.classes)


def _label_columns(target: Target, names: ClassNames) -> dict[str, Column]:
    """Return the columns for a row's raw class value (``stated``) and its code (``label``)."""
    if target == RANK_TARGET:
        raw_label = col("card_type")
    elif target == SUIT_TARGET:
        raw_label = regexp_substr("labels", lit(rf"(?<= of )({'|'.join(SUITS)})\z"))
    else:
        return {"stated": col("class_index"), "label": col("class_index")}
    return {"stated": raw_label, "label": names.code_of(raw_label)}


@dataclass(frozen=True)
class Splits:
    """A manifest labelled for one target, and the class names shared by its three splits."""

    target: Target
    names: ClassNames
    labelled: DataFrame

    def rows(self, *splits: str) -> DataFrame:
        """Return the valid rows' ``row_id``, ``split``, ``path`` and ``label``. Opens no files."""
        df = select_split(select_target(self.labelled, "label"), *splits or SPLITS)
        df = exclude_paths(
            df.filter("path IS NOT NULL"), EXCLUDED_PATH_PATTERNS.values(), split=TRAIN
        )
        df = exclude_classes(df, "label", self.target.dropped_codes)
        return df.filter(col("label").between(0, self.target.classes - 1))

    def numbered(self, *splits: str) -> DataFrame:
        """Return ``rows`` with ``class_name`` and a per-split ``ordinal`` ordered by ``row_id``."""
        indexed_df = add_row_index(self.rows(*splits), ["row_id"], by=["split"])
        class_name = self.names.name_of("label").alias("class_name")
        return indexed_df.select(
            "row_id", "split", "path", "label", class_name, "ordinal"
        )

    def vocabulary(self) -> DataFrame:
        """Return every class code and its name, including rank codes that no model predicts."""
        if self.target == RANK_TARGET:
            return build_sorted_vocab_fast(self.labelled, "card_type")
        return self.names.table(self.labelled.sparkSession).coalesce(1)

    def outcomes(self) -> DataFrame:
        """Add an ``outcome`` to every manifest row: 'kept', or the first filter that rejects it."""
        split = col("data_set")
        path = col("filepaths")
        label = col("label")
        outcome = when(split.isNull() | ~split.isin(*SPLITS), "unknown_split")
        outcome = outcome.when(path.isNull(), "no_path")
        for reason, pattern in EXCLUDED_PATH_PATTERNS.items():
            outcome = outcome.when(
                (split == TRAIN) & _path_matches(path, pattern), reason
            )
        outcome = outcome.when(
            label.isin(list(self.target.dropped_codes)), "dropped_class"
        )
        outcome = outcome.when(label.between(0, self.target.classes - 1), "kept")
        return self.labelled.withColumn("outcome", outcome.otherwise("bad_label"))

    def set_aside(self) -> DataFrame:
        """Return the rejected manifest rows, each with a ``reason``."""
        outcome = col("outcome")
        label_error = when(col("stated").isNull(), "no_label").otherwise(
            "label_out_of_range"
        )
        reason = when(outcome == "bad_label", label_error).otherwise(outcome)
        rejected_df = (
            self.outcomes().filter(outcome != "kept").withColumn("reason", reason)
        )
        return rejected_df.drop("stated", "label", "outcome")


def prepare_splits(manifest_df: DataFrame, target: Target = CARD_TARGET) -> Splits:
    """Label a manifest by rank, by suit, or by ``class_index`` for any other target."""
    names = fit_class_names(manifest_df, target)
    return Splits(target, names, manifest_df.withColumns(_label_columns(target, names)))


def split_sizes(df: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Count the rows (``n``) and distinct paths per split."""
    path_counts_df = df.groupBy("split", *by, "path").count()
    return path_counts_df.groupBy("split", *by).agg(
        F.sum("count").alias("n"), count("*").alias("distinct_paths")
    )
