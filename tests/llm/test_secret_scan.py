"""Tests for secret detection and redaction. All keys and passwords in this file are fake."""

import base64
import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from quayside.llm.secret_scan import (
    generate_default_samples,
    redacted,
    train_randomness_model,
    with_secrets,
)
from quayside.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, create_docs_df
from tests.support import collect_multiset, table

SAMPLES_SCHEMA = "sample string, is_secret boolean"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
CODE_IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean MAX_CONCURRENT_STREAMS internationalization
    org/licenses/LICENSE-2 shuffle_partition_count counterrevolutionaries XMLHttpRequestUpload
    src/main/resources/application Content-Security-Policy 4111111111111111 --------------------
    annual-report-2023-final Donaudampfschifffahrtsgesellschaft onBeforeUnmountHook
""".split()


def brute_force_scan(text, whole_matches=False):
    return [
        (kind, start, end)
        for start, _, kind, end in sorted(
            (
                match.start(0 if whole_matches else group),
                rule_index,
                kind,
                match.end(group),
            )
            for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        generate_default_samples(read_table(spark, sample_dir, "documents"))
    )


def test_pattern_detection_matches_brute_force(spark, model):
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "passwd",
        "=",
        " : ",
        "'",
        '"',
        " ",
    ]
    fragments += [
        "é😀",
        "\n",
        "AKIA",
        "abc",
        "AKIA12345678",
        "ABCDEFGH",
        "0123456789ab",
        "secret=",
        "secret=",
    ]
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    secrets_by_id = collect_by_doc_id(
        with_secrets(create_docs_df(spark, texts), model), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(secret) for secret in secrets_by_id[doc_id] if secret.kind != "random"
        ] == brute_force_scan(text)


def test_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(8)
    keys = ["".join(rng.choices(ascii_letters + digits, k=24)) for _ in range(300)]
    for encode in (base64.b64encode, base64.b32encode):
        keys += [encode(rng.randbytes(20)).decode() for _ in range(300)]
    keys += [rng.randbytes(10).hex().upper() for _ in range(300)]
    assert sum(map(model.is_random, keys)) > 0.97 * len(keys)
    assert [name for name in CODE_IDENTIFIERS if model.is_random(name)] == []


@pytest.mark.parametrize(
    "url",
    [
        "https://example.com/api/webhooks/notifications/{}",
        "https://example.com/api/webhooks/notifications/subscriptions/{}/messages/latest",
        "https://example.com/downloadCustomerReport{}WithDefaultSettings.pdf",
    ],
)
def test_fully_redacts_keys_in_urls(spark, model, url):
    rng = random.Random(9)
    texts = [
        url.format("".join(rng.choices(ascii_letters + digits + "+/", k=24)))
        for _ in range(300)
    ]
    redacted_texts = collect_by_doc_id(
        create_docs_df(spark, texts), redacted("text", model)
    ).values()
    assert sum(
        text.removesuffix(".pdf") == "https://example.[SECRET]"
        for text in redacted_texts
    ) > 0.97 * len(texts)


@pytest.mark.parametrize("alphabet", [ascii_lowercase, ascii_uppercase])
def test_detects_most_single_case_alphabetic_keys(model, alphabet):
    rng = random.Random(10)
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(1000)]
    assert sum(map(model.is_random, keys)) > 0.7 * len(keys)


def test_ignores_names_dates_and_ids_in_paths(model):
    segments = [
        *CODE_IDENTIFIERS,
        "2023/10/15/1234567890",
        "2024-03-04_2024-03-11",
        "1234567890123456789",
    ]
    paths = [
        f"com/api/webhooks/notifications/{segment}/messages" for segment in segments
    ]
    assert [path for path in paths if model.is_random(path)] == []


def test_preserves_path_around_pattern_match(spark, model):
    url = "https://example.com/api/webhooks/notifications/subscriptions/{}/messages/latest/attachments/download"
    redacted_texts = collect_by_doc_id(
        create_docs_df(spark, [url.format("3f9a0c41be77d25a90c3e1f4")]),
        redacted("text", model),
    )
    assert redacted_texts == {0: url.format("[SECRET]")}


def test_randomness_model_learns_from_training_samples(spark):
    samples = [
        ("abababab", True),
        ("cdcdcdcd é", False),
        (None, True),
        ("abab", None),
        ("", False),
    ] * 20
    model = train_randomness_model(table(spark, SAMPLES_SCHEMA, samples))
    assert model.log_ratio("abababababab") > 1 > -1 > model.log_ratio("cdcdcdcdcdcd")
    assert not train_randomness_model(table(spark, SAMPLES_SCHEMA, [])).is_random(
        "q8Zr2LxV0pT7mK4wY9bN"
    )


def test_redacts_each_secret_once_and_preserves_other_text(spark, model):
    filler = "é harmless " * 50_000
    texts = [
        f'{filler}token = "{"0a1b" * 10}" and q8Zr2LxV0pT7mK4wY9bN==.',
        None,
        "",
        " ".join(CODE_IDENTIFIERS),
    ]
    redacted_texts = collect_by_doc_id(
        create_docs_df(spark, texts), redacted("text", model)
    )
    assert redacted_texts == dict(
        enumerate([f'{filler}token = "[SECRET]" and [SECRET].', *texts[1:]])
    )


def test_preserves_duplicate_rows_and_overwrites_existing_secrets_column(spark, model):
    docs_df = table(
        spark,
        "doc_id long, text string, secrets string",
        [(None, "secret: hunter2", "old")] * 2,
    )
    secrets_df = with_secrets(docs_df, model).selectExpr("doc_id", "inline(secrets)")
    assert collect_multiset(secrets_df) == {(None, "assign", 8, 15): 2}
