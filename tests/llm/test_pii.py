"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import cProfile
import hashlib
import pstats
import re
import sys
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.llm.pii import (
    default_pii_model,
    find_spans,
    redact_personal_data,
    train_pii_model,
)
from tsrisk.llm.pii_examples import Example, generate_synthetic_examples
from tsrisk.llm.pii_features import Candidates
from tsrisk.llm.queries import personal_data_spans
from tsrisk.llm.semi_crf import Lattice, SemiMarkovCrf


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if REFERENCE_PATTERNS[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


def detect_spans(texts):
    return find_spans(pa.array(texts, pa.string()), default_pii_model())


TEXT_FRAGMENTS = [
    *"a@.+- (\n😀é0٣",
    "x@y.z",
    "1.2.3",
    "256",
    "0255",
    "4111 1111 1111 1111",
    "+1 555 010",
    "37828224631000",
    "5",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_exact_spans_match_reference_patterns_and_model_spans_do_not_overlap(texts):
    for text, spans in zip(texts, detect_spans(texts)):
        assert [span[:3] for span in spans if span[3]] == find_reference_spans(text)
        assert all(
            a is b or a[3] or a[2] <= b[1] or b[2] <= a[1] for a in spans for b in spans
        )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(7)
    starts, stops = np.array(
        [(a, b) for a in range(5) for b in range(a + 1, min(a + 3, 5) + 1)]
    ).T
    lattice = Lattice(np.array([0, 6]), starts, stops, np.arange(len(starts))[:, None])
    for _ in range(30):
        crf = SemiMarkovCrf(len(starts), 2)
        crf.weights[:], crf.transitions[:] = rng.normal(
            -1, 2, crf.weights.shape
        ), rng.normal(0, 1, (3, 3))
        crf.transitions[0, 0] = 0

        def enumerate_paths(pos, prev_label):
            if pos == 6:
                return [(0.0, [])]
            paths = [
                (crf.transitions[prev_label, 0] + score, rest)
                for score, rest in enumerate_paths(pos + 1, 0)
            ]
            for span_idx, label in (
                (span_idx, label)
                for span_idx in np.flatnonzero(starts == pos)
                for label in (1, 2)
            ):
                span_score = (
                    crf.transitions[prev_label, label]
                    + crf.weights[span_idx, label - 1]
                )
                paths += [
                    (span_score + score, [(span_idx, label), *rest])
                    for score, rest in enumerate_paths(stops[span_idx], label)
                ]
            return paths

        all_paths = enumerate_paths(0, 0)
        assert crf.decode(lattice) == [
            (starts[span_idx], stops[span_idx], label)
            for span_idx, label in max(all_paths)[1]
        ]
        marginals = np.zeros_like(crf.weights, float)
        normalizer = sum(np.exp(score) for score, _ in all_paths)
        for score, entities in all_paths:
            for span_idx, label in entities:
                marginals[span_idx, label - 1] += np.exp(score) / normalizer
        assert crf.expectations(lattice)[0] == pytest.approx(marginals, abs=1e-6)


def test_predicts_span_boundaries_and_types_on_held_out_sentences():
    examples = generate_synthetic_examples(1000, seed=99)
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    spans = detect_spans([example.text for example in examples])
    predicted = {
        (i, *span[:3])
        for i, doc_spans in enumerate(spans)
        for span in doc_spans
        if not span[3]
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def make_names_without_cues(seeds):
    """Generate examples with synthetic person names and no digits or cue words."""
    examples = []
    for seed in seeds:
        given_name, surname, *filler_words = random_words(seed, 4, "bcfghjlu")
        prefix = ["Please contact ", "It was signed by "][seed % 2]
        name = f"{given_name} {surname}".title()
        span = "person", len(prefix), len(prefix + name)
        examples.append(
            Example(" ".join([prefix + name, *filler_words[: seed % 3]]), (span,))
        )
    return examples


@pytest.fixture(scope="module")
def retrained():
    pairs = zip(generate_synthetic_examples(400), make_names_without_cues(range(400)))
    return train_pii_model([example for pair in pairs for example in pair])


def test_retrained_model_detects_names_without_cues(retrained):
    examples = [
        Example("Please contact Ada Quill", (("person", 15, 24),)),
        *make_names_without_cues(range(1000, 1200)),
    ]
    spans = find_spans(pa.array([example.text for example in examples]), retrained)
    is_correct = [
        doc_spans == [(*example.spans[0], False)]
        for doc_spans, example in zip(spans, examples)
    ]
    assert is_correct[0] and np.mean(is_correct) >= 0.95
    assert find_spans(pa.array(["Please contact the office today"]), retrained) == [[]]


def test_pruning_preserves_segmentation(retrained):
    lines = [
        example.text
        for example in [
            *generate_synthetic_examples(200, seed=5),
            *make_names_without_cues(range(2000, 2050)),
        ]
    ]
    candidates = Candidates(
        [*lines, " ".join(random_words(1, 200)), " ".join(random_words(2, 200)).title()]
    )
    for crf in (default_pii_model().field, retrained.field):
        assert crf.decode(candidates.lattice(crf)) == crf.decode(candidates.lattice())


def test_redacts_pii_and_preserves_other_text(spark):
    redactions = {
        "Ask Dr. Ada Quill, born on 14 March 1971, today.": "Ask Dr. [PERSON], born on [BIRTH_DATE], today.",
        "😀 She moved to 12 Larch Street and\ncall (555) 010-4477.": "😀 She moved to [ADDRESS] and\ncall [LOCAL_PHONE].",
        'Set api_key="9f8e7d6c5b4a39281706f5e4d3c2b1a0" first': 'Set api_key="[SECRET]" first',
        "ada@example.org or ada at example dot org": "[EMAIL] or [SPELLED_EMAIL]",
        "From 10.0.0.1@example.org with 4111-1111-1111-1111": "From [EMAIL] with [CARD]",
    }
    non_pii_texts = [
        "Version 2.4.1 of 2019-05-06 costs $1,250 on page 12.",
        "The key to order 1234567812345678",
        *EDGE_CASE_TEXTS,
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in [*expected, *expected]])
    )
    rows = redact_personal_data(docs, default_pii_model()).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.text: row.redacted_text for row in rows} == expected
    )
    assert_conflicting_columns_preserved(rows)


def test_very_long_runs_take_linear_time():
    default_pii_model()
    start_time = time.process_time()
    spans = detect_spans(
        [
            "a" * 300_000 + " b@example.org",
            "1" * 300_000 + ".",
            "0" * 9000 + ".1.2.3",
            "1 " * 20_000,
        ]
    )
    assert [[span[0] for span in doc_spans if span[3]] for doc_spans in spans] == [
        ["email"],
        [],
        ["ip"],
        [],
    ]
    assert time.process_time() - start_time < 20


def test_peak_memory_is_bounded_on_numeric_text():
    default_pii_model()
    tracemalloc.start()
    detect_spans(["1 22 3 " * 20_000])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50e6


def test_job_matches_reference_patterns_and_adds_spans_only_to_documents_with_secrets_or_phones(
    spark, medium_data
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_data, "documents")
    }
    rows = personal_data_spans(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            serialized.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in REFERENCE_PATTERNS
            )
            == serialized
        )
        assert row.spans.count("secret") >= texts[row.doc_id].count('token = "')
        assert row.spans == serialized or re.search(
            r"(?i)[0-9a-f]{40}|\d{3}-\d{4}", texts[row.doc_id]
        )


def test_tokens_are_alphanumeric_runs_or_single_symbols_in_all_unicode_scripts():
    line = "".join(
        f"a{chr(code)}"
        for code in range(sys.maxunicode + 1)
        if chr(code).isprintable() or code < 0x3100
    )
    candidates = Candidates([line])
    expected = [match.span() for match in re.finditer(r"[^\W_]+|\S|\n", f"{line}\n")]
    assert list(zip(candidates.starts.tolist(), candidates.stops.tolist())) == expected


def test_repeated_tokens_do_not_add_python_calls():
    Candidates(["Arrow imports further modules on first use."])
    with cProfile.Profile() as profile:
        Candidates(["the same few words, again and again. " * 2000])
    assert pstats.Stats(profile).total_calls < 1000
