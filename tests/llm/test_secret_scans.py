"""Test secret scanning. All credentials are fake, either seeded random values or handwritten."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, lit, struct

from deckvision.llm import queries, secret_scans
from deckvision.llm.secret_examples import generate_synthetic_findings
from deckvision.llm.secret_scans import PLACEHOLDER, redact_secrets, scan_secrets
from deckvision.llm.vocabularies import Vocabulary, extract_whole_words
from tests.llm.corpus import documents, edge_case_rows, prose, count_row_occurrences
from tests.support.tables import get_executed_plan, read_rows

DICTIONARY_WORDS = (
    "user name file path read write value table default manager account service".split()
)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_TOKEN = random_string(40, "0123456789abcdef")
KEY_LINES = f"{random_string(64)}\n" * 9
KEY_BLOCK = f"-----BEGIN PRIVATE KEY-----\n{KEY_LINES}-----END PRIVATE KEY-----"
ENCRYPTED_BLOCK = (
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n"
    f"DEK-Info: AES-128-CBC,{HEX_TOKEN[:32].upper()}\n\n{KEY_LINES}-----END RSA PRIVATE KEY-----"
)
PGP_BLOCK = (
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: GnuPG v2 (GNU/Linux)\n\n"
    f"{KEY_LINES}={random_string(4)}\n-----END PGP PRIVATE KEY BLOCK-----"
)

# Each case is (prefix, secret, suffix).
SECRET_CASES = [
    ('née token = "', HEX_TOKEN, '" ka lo'),
    ("aws_secret_access_key2 = ", random_string(41), "\n"),
    ("clone it with ", "ghp_" + random_string(36), " today"),
    ("Authorization: Bearer ", random_string(32), ""),
    ("postgres://admin:", random_string(14), "@db.invalid/main"),
    ("password: '", "Table4821!x", "'"),
    ("", KEY_BLOCK, "\n"),
    (f"commit {HEX_TOKEN} {prose(40_000, 0)} API_KEY=", random_string(30), " end"),
    ("", ENCRYPTED_BLOCK, "\n"),
    ('{"private_key": "', ENCRYPTED_BLOCK.replace("\n", r"\n"), '"}'),
    ("ka lo\n", PGP_BLOCK, ""),
    # Handwritten fake passwords.
    ('password = "', "hunter2", '"'),
    ("password=", "correcthorsebattery", " ka lo"),
    ('{"password": "', "correct horse, battery", '"}'),
    ("pwd: '", "Table4821,x;y&z", "'"),
    ('passwd = "', r"Tab\"le48", '"'),
    ("Server=db;Password=", "ab;Table&4821", ";User=sa"),
    ("DB_PASSWORD=", "x7Q", "\n"),
]
NON_SECRET_CASES = [
    (f"fixed in commit {HEX_TOKEN}", "src"),
    (f'sha256 = "{HEX_TOKEN}"', None),
    ('token = "YOUR_API_TOKEN_HERE"', "config"),
    ('token = "xxxxxxxxxxxxxxxxxxxxxxxx"', "config"),
    ("password = ${DB_PASSWORD}", "config"),
    ("key = defaultAccountManagerName", "src"),
    ("order 4000123412341234 shipped", "src"),
    (f'token = "{HEX_TOKEN}"', "tests/fixtures/login.py"),
    ("password = None", "src"),
    ("sorted(names, key=len, reverse=True)", "src"),
    ("here is the secret: nobody reads the manual", "src"),
]


@pytest.fixture(scope="module")
def forest(spark):
    findings = generate_synthetic_findings(spark, DICTIONARY_WORDS)
    null_row_df = findings.limit(1).select(
        *(lit(None).alias(name) for name in findings.columns)
    )
    return secret_scans.train_secret_forest(
        findings.union(null_row_df), DICTIONARY_WORDS
    )


@pytest.fixture(scope="module")
def clean_rows():
    return [(100 + i, *case) for i, case in enumerate(NON_SECRET_CASES)] + [
        (*r, None) for r in edge_case_rows()
    ]


@pytest.fixture(scope="module")
def docs(spark, clean_rows):
    secret_rows = [(i, "".join(parts), "src") for i, parts in enumerate(SECRET_CASES)]
    return documents(spark, secret_rows + secret_rows[:1] + clean_rows, "source string")


def test_forest_flags_secrets_and_rejects_false_positives(docs, forest):
    findings = scan_secrets(docs, forest, "source")
    plan = get_executed_plan(findings)
    rows = findings.collect()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    expected = [
        (i, len(prefix), len(secret))
        for i, (prefix, secret, _) in enumerate(SECRET_CASES)
    ]
    assert count_row_occurrences(
        row[:3] for row in rows if row.is_secret
    ) == count_row_occurrences(expected)
    assert {row.doc_id for row in rows} >= {
        100 + i for i in range(len(NON_SECRET_CASES))
    }
    assert max(len(row.preview) for row in rows) == 4


def test_redaction_replaces_only_secrets(docs, forest, clean_rows):
    redacted = redact_secrets(docs, forest, "source")
    expected = [
        (i, f"{prefix}{PLACEHOLDER}{suffix}", "src")
        for i, (prefix, _, suffix) in enumerate(SECRET_CASES)
    ]
    assert redacted.columns == docs.columns
    assert count_row_occurrences(
        redacted, "doc_id", "text", "source"
    ) == count_row_occurrences(expected + expected[:1] + clean_rows)


def test_held_out_accuracy(spark, forest):
    held_out = generate_synthetic_findings(
        spark, DICTIONARY_WORDS, 600, seed=1
    ).collect()
    rows = [
        (i, f"{f.before}{f.value}{f.after}", f.path) for i, f in enumerate(held_out)
    ]
    actual = scan_secrets(
        documents(spark, rows, "path string"), forest, "path"
    ).collect()
    predictions = {row[:3]: row.is_secret for row in actual}
    is_correct = [
        predictions[location] == finding.is_secret
        for i, finding in enumerate(held_out)
        if (location := (i, len(finding.before), len(finding.value))) in predictions
    ]
    assert len(is_correct) > 400 and sum(is_correct) / len(is_correct) > 0.96


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both true and false"):
        secret_scans.train_secret_forest(
            generate_synthetic_findings(spark, [], 20).where("is_secret"), []
        )


def test_dictionary_contains_common_words(spark):
    words = extract_whole_words(Vocabulary.read(queries.PIECE_VOCABULARY))
    assert set(DICTIONARY_WORDS) < set(words) and len(set(words)) == len(words)
    docs = documents(spark, list(enumerate([*words, "qzx", "userr"])))
    unmatched_df = docs.where(
        f"NOT {secret_scans._word_lookup_sql('text', set(words))}"
    )
    assert sorted(row.text for row in unmatched_df.collect()) == ["qzx", "userr"]


def test_filtering_synthetic_findings_does_not_duplicate_dictionary_in_plan(spark):
    findings = generate_synthetic_findings(spark, DICTIONARY_WORDS).where(
        "length(value) > 0"
    )
    plan = findings._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("manager") <= 3


def test_forest_sql_matches_fitted_tree_predictions(spark):
    features_df = spark.range(400).selectExpr(
        *(f"hash(id, '{n}') / 2e9 AS {n}" for n in "xyz")
    )
    examples = features_df.selectExpr("*", "double(x * y > z / 3) AS label")
    vectors = VectorAssembler(inputCols=list("xyz"), outputCol="features").transform(
        examples
    )
    model = RandomForestClassifier(numTrees=3, maxDepth=6, seed=0).fit(vectors)
    score_col = expr(secret_scans.forest_to_sql(model, list("xyz")))
    actual = (
        vectors.withColumn("f", struct(*"xyz")).select("features", score_col).take(150)
    )
    trees = model.trees
    assert all(
        score == np.mean([tree.predict(features) for tree in trees])
        for features, score in actual
    )
    assert len({score for _, score in actual}) == 4


def test_threshold_is_inclusive_and_empty_input_has_no_findings(spark):
    threshold_forest = secret_scans.SecretForest("0.5D", ())
    docs = documents(spark, [(1, f"a {HEX_TOKEN}")])
    assert scan_secrets(docs, threshold_forest).first().is_secret
    assert redact_secrets(docs, threshold_forest).first().text == f"a {PLACEHOLDER}"
    assert scan_secrets(documents(spark, []), threshold_forest).collect() == []


def test_secret_findings_flags_only_tokens_in_test_data(spark, small_data):
    expected = [
        (row["doc_id"], match.start(1), 40)
        for row in read_rows(small_data, "documents")
        for match in re.finditer(r'(?i)token\s+=\s+"([0-9a-f]{40})"', row["text"] or "")
    ]
    findings = queries.secret_findings(spark, small_data).collect()
    assert count_row_occurrences(
        row[:3] for row in findings if row.is_secret
    ) == count_row_occurrences(expected)
    assert len(findings) > 2 * len(expected) > 0
