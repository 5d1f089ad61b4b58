"""Synthetic labelled findings to bootstrap the secret classifier when no training data exists yet.

All values are generated from hashes of the row number; none is a real credential.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from deckvision.llm.secret_scans import (
    CREDENTIAL_WORDS,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    KEYWORDS,
    PASSWORD_WORDS,
    SAMPLE_PATH_WORDS,
    SETTINGS_PATH_WORDS,
    DUMMY_VALUE_WORDS,
    quoted,
)

# Each entry is (value formats, contexts, path types, is_secret), with options separated by spaces.
FINDING_KINDS = [
    ("hex alphanumeric base64 uuid", "credential", "ordinary", True),
    ("hex alphanumeric", "credential", "ordinary", True),
    ("password", "credential", "ordinary", True),
    ("punctuated joined_words", "credential password", "ordinary", True),
    ("word short phrase", "password", "ordinary", True),
    ("issued private_key", "prose credential setting", "ordinary sample", True),
    ("hex alphanumeric base64 uuid", "harmless", "ordinary sample", False),
    (
        "hex alphanumeric base64 uuid password",
        "prose setting",
        "ordinary sample",
        False,
    ),
    ("hex alphanumeric password", "credential", "sample", False),
    (
        "hex alphanumeric password",
        "named_stand_in remarked_stand_in",
        "ordinary",
        False,
    ),
    ("stand_in code identifier", "credential", "ordinary sample", False),
    ("number code identifier", "prose setting harmless", "ordinary sample", False),
    ("keyword keyword stand_in code", "password", "ordinary sample", False),
    ("word word keyword", "sentence lookup", "ordinary sample", False),
]


class _RandomSqlBuilder:
    """Builds SQL for independent random draws, each deterministic given the seed and row ``id``."""

    def __init__(self, seed: int):
        self._seed, self._salts = seed, count()

    def below(self, bound: int | str) -> str:
        return f"int(pmod(xxhash64(id, {self._seed}, {next(self._salts)}), {bound}))"

    def element(self, array: str) -> str:
        return f"{array}[{self.below(f'size({array})')}]"

    def one_of(self, *expressions: str) -> str:
        return f"elt(1 + {self.below(len(expressions))}, {', '.join(expressions)})"

    def word(self, *words: str) -> str:
        return self.one_of(*map(quoted, words))


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    n_findings: int = 8000,
    seed: int = 0,
) -> DataFrame:
    """Generate (value, before, after, path, is_secret) rows for all ``FINDING_KINDS``, using
    ``dictionary`` for filler words."""
    rng = _RandomSqlBuilder(seed)
    word = rng.word

    def sample_kind_field(field_idx: int) -> str:
        options = ", ".join(quoted(str(kind[field_idx])) for kind in FINDING_KINDS)
        return rng.element(
            f"split(elt(1 + int(id % {len(FINDING_KINDS)}), {options}), ' ')"
        )

    def case_when(name: str, branches: dict[str, str]) -> str:
        return f"CASE {name} {' '.join(f'WHEN {quoted(k)} THEN {v}' for k, v in branches.items())} END"

    vocabulary = f"split({quoted(' '.join(dictionary or DUMMY_VALUE_WORDS))}, ' ')"
    random_fields = spark.range(n_findings, numPartitions=1).selectExpr(
        "id",
        *(
            f"{sample_kind_field(i)} AS {name}"
            for i, name in enumerate(["form", "context", "place", "kind"])
        ),
        *(f"{rng.element(vocabulary)} AS {name}" for name in ("one", "two", "three")),
        f"sha2(concat_ws(':', id, {seed}), 512) AS noise",
        r"regexp_replace(base64(unhex(noise)), r'\s', '') AS encoded",
        "translate(encoded, '+/=', '') AS letters",
        f"{word('', '', 'api_', 'access_', 'client_', 'DB_')} || {word(*CREDENTIAL_WORDS)} AS name",
        word(' = "', "=", ": ", '": "', " = '", " ") + " AS equals",
        word('"', "'", "") + " AS mark",
        f"{word(*(w for w in DUMMY_VALUE_WORDS if w != 'your'))} AS stand_in",
    )
    directories = {
        "ordinary": rng.one_of("'src'", "''", "one", word(*SETTINGS_PATH_WORDS)),
        "sample": word(*SAMPLE_PATH_WORDS),
    }
    separator = word(" ", "\n", ". ")
    default_terminator = word('" ', " ")
    newline = quoted("\n")
    terminator = (
        f"CASE WHEN context IN ('password', 'lookup') THEN mark || {newline} "
        f"WHEN context = 'sentence' THEN ' ' ELSE {default_terminator} END"
    )
    findings = _add_pushdown_barrier(random_fields).selectExpr(
        f"{case_when('form', _value_expressions(rng))} AS value",
        f"three || {separator} || {case_when('context', _context_expressions(rng))} AS before",
        f"{terminator} || IF(context = 'remarked_stand_in', '# ' || stand_in, one) AS after",
        f"{case_when('place', directories)} || '/' || three || {word('.py', '.yml', '.md', '')} AS path",
        "boolean(kind) AS is_secret",
    )
    return _add_pushdown_barrier(findings)


def _add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Wrap ``df`` in a generator to block predicate pushdown. A pushed-down filter would inline a
    column's expression at every reference, duplicating the whole dictionary for each word.
    """
    return df.selectExpr("inline(array(struct(*)))")


def _value_expressions(rng: _RandomSqlBuilder) -> dict[str, str]:
    below = rng.below
    one_of = rng.one_of
    word = rng.word
    issuer = word(*ISSUER_PREFIXES)
    return {
        "hex": f"left({one_of('noise', 'noise', 'upper(noise)')}, 16 + 8 * {below(7)})",
        "alphanumeric": f"left(letters, 16 + {below(40)})",
        "base64": f"left(encoded, 22 + {below(60)}) || {word('', '=', '==')}",
        "uuid": "regexp_replace(noise, '^(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5')",
        "issued": f"{issuer} || left({one_of('letters', 'upper(letters)')}, 16 + {below(60)})",
        "private_key": f"'-----BEGIN PRIVATE KEY-----' || repeat(encoded, 2 + {below(30)})",
        "password": one_of(
            f"initcap(one) || {below(10_000)} || {word('!', '#', '', '@')} || two",
            f"left(letters, 8 + {below(8)}) || {word('!', '#', '', '*')}",
        ),
        "punctuated": f"left(letters, 2 + {below(12)}) || {word(*',;&')} "
        f"|| {one_of('two', f'right(letters, 2 + {below(12)})')}",
        "joined_words": "one || two || three",
        "phrase": f"concat_ws(' ', one || {word('', ',')}, two, three)",
        "word": one_of("one", "one", "initcap(one)", "reverse(one)"),
        "short": one_of(
            f"{one_of('one', 'reverse(one)')} || {below(100)}",
            f"left(letters, 3 + {below(5)})",
            f"string({below(1_000_000)})",
        ),
        "keyword": one_of(
            word(*KEYWORDS), f"initcap({word(*KEYWORDS)})", word("...", "***", "{")
        ),
        "number": f"left(translate(noise, 'abcdef', ''), 8 + {below(16)})",
        "identifier": one_of(
            f"concat_ws({word('_', '-')}, one, two, three)",
            "upper(one || '_' || two)",
            f"one || initcap(two) || initcap(three) || {word('', '2', 'V1')}",
        ),
        "code": one_of(
            "'$' || '{' || upper(name) || '}'",
            "'settings.' || upper(name)",
            "'get_' || name || '(' || one || ')'",
            "'/etc/' || one || '/' || two || '.pem'",
            "'os.environ['",
        ),
        "stand_in": one_of(
            "'YOUR_' || upper(name) || '_HERE'",
            "'<' || name || '-' || one || '>'",
            f"stand_in || {word('', '123', '-value')}",
            f"repeat({word(*'xX0*')}, 12 + {below(30)})",
            f"{issuer} || repeat({word(*'xX0*')}, 12 + {below(30)})",
            f"{issuer} || upper(left(letters, 9)) || 'EXAMPLE'",
        ),
    }


def _context_expressions(rng: _RandomSqlBuilder) -> dict[str, str]:
    auth_prefix = rng.one_of("'Authorization: Bearer '", "'postgres://' || one || ':'")
    credential = rng.one_of("name || equals", "upper(name) || equals", auth_prefix)
    qualifier = rng.word("", "request_", "file ")
    assignment = f"{rng.word(' = ', '=', ': ')} || mark"
    non_password_words = [
        word for word in CREDENTIAL_WORDS if word not in PASSWORD_WORDS
    ]
    return {
        "credential": credential,
        "password": f"{rng.word('', 'db_')} || {rng.word(*PASSWORD_WORDS)} || {assignment}",
        "lookup": f"{rng.word(*non_password_words)} || {assignment}",
        "sentence": f"{rng.word(*CREDENTIAL_WORDS)} || ': '",
        "remarked_stand_in": credential,
        "named_stand_in": "stand_in || '_' || name || equals",
        "harmless": f"{qualifier} || {rng.word(*HARMLESS_WORDS)} || equals",
        "setting": "two || equals",
        "prose": "two || ' '",
    }
