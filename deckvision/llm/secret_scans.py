"""Secret scanning, with a random forest that removes false positives.

A high-recall regex finds candidates. The forest classifies each one by its length, character
transitions, dictionary word coverage, document path and surrounding context. The forest is trained
with Spark ML and then compiled to a single SQL expression, so scanning and redaction run in the
JVM, in the same stage as the document scan.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, posexplode, struct, xxhash64

from deckvision.llm import rows
from deckvision.llm.staging import setting, workspace

PLACEHOLDER = "[REDACTED]"
CONTEXT_CHARS = 48

# Words that indicate a credential, a harmless identifier, or a dummy value.
CREDENTIAL_WORDS = "token secret password passwd pwd key auth bearer credential".split()
HARMLESS_WORDS = (
    "commit sha1 sha256 md5 checksum digest hash etag id uuid version integrity"
).split()
DUMMY_VALUE_WORDS = (
    "example sample dummy fake placeholder changeme your redacted".split()
)

# Names of user-chosen credentials, whose value may be any word, and programming language keywords.
PASSWORD_WORDS = "secret password passwd pwd".split()
KEYWORDS = "true false null none nil undefined str string".split()

_TOKEN_CHAR = r"[A-Za-z0-9+/_~-]"
_CREDENTIAL_ASSIGNMENT = (
    rf"(?i:{'|'.join(CREDENTIAL_WORDS)})[sS_]?\d{{0,4}}"
    r"""["'\]]{0,2}[ \t]{0,4}(?:=>|:=|[=:])[ \t]{0,4}"""
)
_KEY_HEADER = r"(?:\s|\\[rn])++[A-Za-z-]++:(?:(?!-----|\\[rn]).)*+"
_CANDIDATE_PATTERNS = [
    rf"-----BEGIN [A-Z ]{{0,24}}PRIVATE KEY(?: BLOCK)?-----(?:{_KEY_HEADER})*+"
    r"[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{1,41}-----",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    # The password in scheme://user:password@host.
    r"(?<=\w:)[^\s:/@]{6,}+(?=@\w)",
    # A full quoted credential value. The short lookbehind rejects most positions before the long one runs.
    *(
        rf"(?<={quote})(?<={_CREDENTIAL_ASSIGNMENT}{quote})(?!\w++://)(?:[^{quote}\\\r\n]|\\.)++(?={quote})"
        for quote in "\"'`"
    ),
    # A full unquoted credential value, up to whitespace, closing punctuation or the next setting.
    rf"(?<=[=:>][ \t]{{0,4}})(?<={_CREDENTIAL_ASSIGNMENT})"
    r"""(?![=>]|\w++://|(?i:bearer|basic|token) \S|[bfru]{1,2}["'])"""
    r"""(?:[^\s"'`,;&]|(?<=\w)["'`](?=\w)|[,;&]++(?![\w.-]++[=:]|[\s"'`]|$))++""",
    # Any other assigned value, unless it is a prose word or a URL.
    r"""(?<=[=:] |=|[=:]["']|[=:] ["'])(?![\p{L}-]++[.,;:!?)]*+(?:\s|$)|\w++://)"""
    r"""[^\s"'`,;&]{8,}+""",
    # A long token containing a digit or a lowercase-to-uppercase transition.
    rf"(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR}++(?:={{1,2}}+(?![\w\"']\w))?",
]
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Documented token prefixes: GitHub, GitLab, AWS, Stripe, Slack, Google, npm, JWT and PEM.
ISSUER_PREFIXES = (
    "ghp_ gho_ ghs_ glpat- AKIA ASIA sk_live_ xoxb- xoxp- AIza npm_ eyJ -----BEGIN"
).split()

# Path components that indicate test or sample data, and those that indicate configuration.
SAMPLE_PATH_WORDS = "test tests fixtures examples mocks".split()
SETTINGS_PATH_WORDS = "env config settings deploy credentials".split()


@dataclass(frozen=True)
class SecretForest:
    """``votes`` is SQL for the fraction of trees that classify the feature struct ``f`` as a secret."""

    votes: str
    dictionary: tuple[str, ...]


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (doc_id, start, length, preview, probability, is_secret) for each candidate in ``docs``.

    ``path`` names the column holding each document's source path. ``start`` is a zero-based
    character offset, and ``preview`` reveals at most three characters. ``threshold`` is inclusive.

    Null and empty texts have no candidates, long texts are scanned in full, and a null path is
    treated as empty. Candidates from duplicate rows are deduplicated; null ids are preserved. An
    empty table yields no rows. Other columns are ignored, regardless of name. Only the findings
    are shuffled, to compute their offsets with a running sum.
    """
    path_sql = _path_sql(path)
    candidates = docs.select(
        rows.doc_id(),
        xxhash64(rows.body(), expr(path_sql)).alias("variant"),
        posexplode(expr(_scored_candidates_sql(forest, path_sql, "scored", "array()"))),
    )
    findings = candidates.select(
        *rows.KEY_COLUMNS,
        "pos",
        length("col.gap").alias("gap"),
        length("col.value").alias("length"),
        expr(
            "concat(left(col.value, least(3, length(col.value) DIV 6)), '…') AS preview"
        ),
        "col.probability",
    ).distinct()
    doc_window = Window.partitionBy(*rows.KEY_COLUMNS).orderBy("pos")
    end_offset = F.sum(col("gap") + col("length")).over(doc_window)
    return findings.select(
        "doc_id",
        (end_offset - col("length")).alias("start"),
        "length",
        "preview",
        "probability",
        (col("probability") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` would find with ``PLACEHOLDER``, without a shuffle.

    All rows, columns and other characters are preserved. Null text stays null.
    """
    segment = f"concat(c.gap, IF(c.probability >= {threshold}D, {quoted(PLACEHOLDER)}, c.value))"
    rebuilt_text = f"concat(array_join(transform(scored, c -> {segment}), ''), element_at(gaps, -1))"
    redacted = _scored_candidates_sql(forest, _path_sql(path), rebuilt_text, "text")
    return docs.withColumn("text", expr(redacted))


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 24,
    max_depth: int = 9,
    max_findings: int = 50_000,
    seed: int = 0,
) -> SecretForest:
    """Fit a random forest to labelled ``findings`` (value, before, after, path, is_secret).

    ``before`` and ``after`` are the text on either side of the value. At most ``max_findings``
    distinct findings are sampled by hash. Rows without a value or a label are dropped, and other
    nulls become empty strings. Raises ``ValueError`` unless the sample contains both classes.
    """
    input_cols = ["value", "before", "after", "path"]
    sample = (
        findings.filter((length("value") > 0) & col("is_secret").isNotNull())
        .select(*input_cols, col("is_secret").cast("double").alias("label"))
        .fillna("")
        .distinct()
        .orderBy(xxhash64(*input_cols), "label")
        .limit(max_findings)
    )
    features = _feature_expressions(dictionary)
    features_df = sample.select("label", struct(*input_cols).alias("c")).selectExpr(
        "label", *(f"{sql} AS {name}" for name, sql in features.items())
    )
    feature_names = list(features)
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    with workspace(findings, "forest") as stage:
        # SQL-generated findings exceed the method size limit in whole-stage codegen. Spark would
        # use hundreds of megabytes of driver memory to detect that, then fall back anyway.
        with setting(findings.sparkSession, "spark.sql.codegen.wholeStage", "false"):
            train_df = stage(features_df).coalesce(1)
        if train_df.select("label").distinct().count() < 2:
            raise ValueError("training needs both true and false findings")
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        return SecretForest(
            forest_to_sql(classifier.fit(vectors), feature_names), tuple(dictionary)
        )


def forest_to_sql(forest: RandomForestClassificationModel, names: list[str]) -> str:
    """Return SQL for the fraction of trees predicting 1, given a struct ``f`` with fields ``names``."""
    trees = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), names)
        for tree in forest.trees
    ]
    return f"({' + '.join(trees)}) / {len(trees)}D"


def _tree_to_sql(lines: Iterator[str], names: list[str]) -> str:
    """Convert the If, Else and Predict lines of a Spark ML tree's debug string to nested IF calls."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, names)
    next(lines)
    return f"IF(f.{names[int(feature_idx)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, names)})"


def _word_lookup_sql(word: str, words: set[str], n_buckets: int = 512) -> str:
    """Return SQL that tests whether an alphabetic ``word`` is in ``words``. The words are hash-bucketed
    into a single literal, because an IN list would add a plan node for each one."""
    buckets = [[] for _ in range(n_buckets)]
    for entry in sorted(filter(str.isalpha, words)):
        buckets[zlib.crc32(entry.encode()) % n_buckets].append(entry)
    hash_table = f"split({quoted(' '.join(map(','.join, buckets)))}, ' ')"
    return f"find_in_set({word}, {hash_table}[int(crc32({word}) % {n_buckets})]) > 0"


def _feature_expressions(dictionary: Sequence[str]) -> dict[str, str]:
    """Return SQL for each feature of a candidate struct ``c`` (value, before, after, path)."""

    def match_ratio(pattern: str) -> str:
        return f"regexp_count(c.value, {quoted(pattern)}) / length(c.value)"

    def rlike(text: str, pattern: str, words: Sequence[str] = ()) -> str:
        return f"{text} RLIKE {quoted(pattern.replace('WORD', '(?:' + '|'.join(words) + ')'))}"

    before = f"right(c.before, {CONTEXT_CHARS})"
    after = f"left(c.after, {CONTEXT_CHARS})"
    words = f"regexp_extract_all(c.value, {quoted('[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])')}, 0)"
    in_dictionary = _word_lookup_sql(
        "lower(word)", {*dictionary, *CREDENTIAL_WORDS, *DUMMY_VALUE_WORDS}
    )
    dictionary_chars = (
        f"length(array_join(filter({words}, word -> {in_dictionary}), ''))"
    )
    key_pattern = r"(?i)WORD(?:s|_?\d+)?\W{1,8}\z|://[^\s/]+:\z"
    after_password = rlike(before, key_pattern, PASSWORD_WORDS)
    # Credential words also appear in ordinary prose and code: "the secret: nobody knows", "key=len".
    is_prose = rlike(
        f"concat(c.value, {after})", r"^\p{L}\p{Ll}{0,14}+(?:[.!?](?!\S)|[,;]? \p{L})"
    )
    after_colon = rlike(before, r": +\z")
    is_plain_value = rlike("c.value", r"^(?:\p{L}\p{Ll}{0,11}|\d{1,3})[.:)\]}]*$")
    is_benign_usage = (
        f"({after_colon} AND {is_prose} OR {is_plain_value} AND NOT ({after_password}))"
    )
    is_code = rlike(
        "c.value", r"^[$<{%\[]|\w[(\[]|^[a-z_]+\.[A-Za-z_]+|^\.{0,2}/[a-z]+/"
    )
    is_identifier = rlike("c.value", "^[a-z]{2,}+(?:[A-Z_-][a-z]{2,}+)++$")
    features = {
        "length": "length(c.value)",
        "class_changes": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "dictionary_coverage": f"{dictionary_chars} / length(c.value)",
        "has_issuer_prefix": rlike("c.value", "^WORD", ISSUER_PREFIXES),
        "is_code": f"{is_code} OR {is_identifier} AND NOT ({after_password})",
        "is_keyword": rlike("c.value", r"(?i)^WORD?[\p{Punct}\s]*$", KEYWORDS),
        "is_stand_in": rlike("c.value", "(?i)WORD", DUMMY_VALUE_WORDS),
        "in_sample_path": rlike(
            "c.path", "(?i)(?<![a-z])WORD(?![a-z])", SAMPLE_PATH_WORDS
        ),
        "in_settings_path": rlike(
            "c.path", "(?i)(?<![a-z])WORD(?![a-z])", SETTINGS_PATH_WORDS
        ),
        "is_assigned": rlike(before, r"""[=:]\s*["']?\z"""),
        "after_credential": f"{rlike(before, key_pattern, CREDENTIAL_WORDS)} AND NOT {is_benign_usage}",
        "after_password": after_password,
        "after_harmless": rlike(before, r"(?i)(?<![a-z])WORD\W{1,8}\z", HARMLESS_WORDS),
        "beside_stand_in": rlike(
            before, r"(?i)(?!your)WORD[ _-]?\w*\W{1,8}\z", DUMMY_VALUE_WORDS
        )
        + " OR "
        + rlike(after, r"(?i)^\S{0,2} *(?:#|//|\() *(?!your)WORD", DUMMY_VALUE_WORDS),
    }
    return {name: f"double({sql})" for name, sql in features.items()}


def _scored_candidates_sql(
    forest: SecretForest, path: str, result: str, fallback: str
) -> str:
    """Return SQL that evaluates ``result``, or ``fallback`` if the text has no candidates.

    ``result`` can reference ``gaps``, the text around the candidates, and ``scored``, which holds
    each candidate's value, probability and preceding gap.
    """
    pattern = quoted(CANDIDATE_PATTERN)
    text = "coalesce(string(text), '')"
    # A long key name can itself be a candidate, so include it in the next candidate's context.
    previous_match = f"IF(i = 0, '', right(found[i - 1], {CONTEXT_CHARS}))"
    candidate = (
        f"named_struct('value', value, 'before', concat({previous_match}, gaps[i]), "
        "'after', gaps[i + 1], 'path', place)"
    )
    features = ", ".join(
        f"'{name}', {sql}"
        for name, sql in _feature_expressions(forest.dictionary).items()
    )
    probability = _let_sql(
        "c", candidate, _let_sql("f", f"named_struct({features})", forest.votes)
    )
    entry = (
        f"named_struct('gap', gaps[i], 'value', value, 'probability', {probability})"
    )
    with_scores = _let_sql("scored", f"transform(found, (value, i) -> {entry})", result)
    with_gaps = _let_sql("gaps", f"split({text}, {pattern})", with_scores)
    matches = f"regexp_extract_all({text}, {pattern}, 0)"
    return _let_sql(
        "place",
        path,
        _let_sql("found", matches, f"IF(size(found) = 0, {fallback}, {with_gaps})"),
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _path_sql(path: str | None) -> str:
    return (
        "''" if path is None else f"coalesce(string(`{path.replace('`', '``')}`), '')"
    )


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
