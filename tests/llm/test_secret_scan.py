"""All credentials in these tests are fake."""

import hashlib
import math
import random
import re
import string

import pytest

from ledgerwind.llm import queries
from ledgerwind.llm.secret_samples import generate_training_samples
from ledgerwind.llm.secret_scan import (
    SECRET_KINDS,
    log_likelihood_ratio,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from ledgerwind.llm.tables import read_corpus_table
from ledgerwind.values import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import final_plan

HEX = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "MADEUP0" * 2 + "XY"
HIGH_ENTROPY_TOKEN = "q8Zr2LmX0vTn5KdWb7YcP3hJ"
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
IDENTIFIERS = """
    fetchWeatherForecastByCity MAXIMUM_CONNECTION_ATTEMPTS internationalization ConcurrentModificationException
    spark/sql/execution/adaptive user_profile_picture_2024 Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload
    how-to-bake-sourdough-bread 4000123412341234 calculate_shipping_weight_v2 getElementsByTagName
""".split()


def reference_rule_spans(text):
    spans = [
        (match.start(), SECRET_KINDS.index(kind), match.end())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"start": start, "end": end, "kind": SECRET_KINDS[rank]}
        for start, rank, end in sorted(spans)
    ]


def make_samples_df(spark, rows):
    return create_dataframe(spark, rows, "token string, is_secret boolean")


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_training_samples(
            make_texts_df(spark, [*EDGE_CASE_TEXTS, generate_text(0, 500)])
        )
    )


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "😀",
        "é",
        "\n",
    ]
    fragments += ["abc", "AKIA", HEX, HEX[1:], AWS_ACCESS_KEY, AWS_ACCESS_KEY[:-1]]
    texts = [*EDGE_CASE_TEXTS, "token:token:abcdefgh", "secret=12345 secret=123456"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    rules_only_model = train_secret_model(make_samples_df(spark, []))
    actual = collect_records(
        scan_secrets(
            with_conflicting_columns(make_texts_df(spark, texts), "secrets"),
            rules_only_model,
        )
    )
    assert [row["secrets"] for row in actual] == [
        reference_rule_spans(text) for text in texts
    ]


def test_log_likelihood_ratio_depends_on_character_order(spark):
    rows = (
        [("ababab", True)] * 500
        + [("aaabbb", False)] * 500
        + [(None, True), ("", False), ("é", True), ("ab", None)]
    )
    ratio = log_likelihood_ratio(
        "text", train_secret_model(make_samples_df(spark, rows))
    )
    tokens = make_texts_df(spark, ["abababab", "aaaabbbb", "", None]).withColumn(
        "ratio", ratio
    )
    alternating, runs, empty, null = (row["ratio"] for row in collect_records(tokens))
    assert (
        alternating > math.log(10)
        and runs < -math.log(10)
        and (empty, null) == (0.0, None)
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/")
    ] + [string.hexdigits.upper()]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    actual = collect_records(
        scan_secrets(
            make_texts_df(spark, [f"é {token}." for token in IDENTIFIERS + keys]), model
        )
    )
    assert [row["text"] for row in actual[: len(IDENTIFIERS)] if row["secrets"]] == []
    assert sum(
        row["secrets"] == [{"start": 2, "end": 34, "kind": "random"}] for row in actual
    ) >= 0.97 * len(keys)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀 token = "{HEX}" and {AWS_ACCESS_KEY}.',
        HIGH_ENTROPY_TOKEN,
        f"{HIGH_ENTROPY_TOKEN}{HEX} é {HEX}",
    ]
    documents = with_conflicting_columns(make_texts_df(spark, texts))
    redacted = redact_secrets(documents, model, placeholder="#")
    assert [row["text"] for row in collect_records(redacted)] == [
        *EDGE_CASE_TEXTS,
        '😀 #" and #.',
        "#",
        "# é #",
    ]
    assert (
        redacted.columns == documents.columns
        and redact_secrets(documents.limit(0), model).count() == 0
    )


def test_redacts_long_text_with_many_secrets(spark, model):
    (row,) = collect_records(
        redact_secrets(
            make_texts_df(spark, [f"é {HEX} " * 30_000]), model, placeholder="#"
        )
    )
    assert row["text"] == "é # " * 30_000


def test_report_matches_reference_without_python_udfs_or_shuffle(spark, sample_tables):
    report = queries.secret_findings(spark, sample_tables)
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(report))
    for row, document in zip(
        collect_records(report),
        collect_records(read_corpus_table(spark, sample_tables, "documents")),
    ):
        spans = reference_rule_spans(document["text"])
        serialized = ",".join(
            f"{span['kind']}:{span['start']}:{span['end']}" for span in spans
        )
        assert (
            row["spans"] == serialized
            and row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            serialized.count(kind) for kind in RULES
        ]
