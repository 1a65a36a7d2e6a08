"""Detection and redaction of personally identifiable information (PII).

Email addresses, IP addresses, card numbers and international phone numbers are matched first, using regexes and
validators. In the remaining text, a semi-Markov conditional random field (CRF) predicts the boundaries and types of
entities that can only be recognised by shape and context, such as secrets, account numbers, names, street addresses
and birth dates.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import NotEnoughDataError
from tsrisk.llm.columns import with_fields
from tsrisk.llm.pii_examples import Example, generate_synthetic_examples
from tsrisk.llm.pii_features import N_SLOTS, Candidates
from tsrisk.llm.semi_crf import SemiMarkovCrf
from tsrisk.llm.tasks import broadcast_model, make_text_udf
from tsrisk.llm.words import counts_to_offsets


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = _digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


# Entity type -> (required substring, regex, validator). The first two regexes also consume incomplete matches, which
# the validator then rejects: retrying from inside such a match would take quadratic time on a long word.
PII_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (".", re.compile(r"[0-9]++((\.[0-9]++){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
}

_PREFILTER_PATTERN = "[0-9@]"
_RESULT_SCHEMA = "spans array<struct<kind: string, start: int, end: int, exact: boolean>>, redacted_text string"


@dataclass(frozen=True)
class PiiModel:
    kinds: tuple[str, ...]
    field: SemiMarkovCrf


def train_pii_model(
    examples: Sequence[Example], epochs: int = 3, batch_size: int = 64
) -> PiiModel:
    """Train the CRF on annotated lines. `examples` is expected to be a bounded sample already.

    A span does not need a cue, but only contributes to training if it is a valid segment: at most `MAX_ENTITY_TOKENS`
    whole tokens, starting with a letter, digit, `(` or `+` and ending with a letter or digit.
    """
    kinds = tuple(
        sorted({kind for example in examples for kind, _, _ in example.spans})
    )
    if not kinds:
        raise NotEnoughDataError("The examples hold no personal data to learn from.")
    batches = []
    for batch in batched(examples, batch_size):
        candidates = Candidates([example.text for example in batch])
        lattice = candidates.lattice()
        label_by_span = {
            (offset + start, offset + end): 1 + kinds.index(kind)
            for offset, example in zip(candidates.offsets.tolist(), batch)
            for kind, start, end in example.spans
        }
        spans = zip(
            candidates.starts[lattice.starts].tolist(),
            candidates.stops[lattice.stops - 1].tolist(),
        )
        batches.append(
            (
                lattice,
                np.array([label_by_span.get(span, 0) for span in spans], np.int64),
            )
        )
    crf = SemiMarkovCrf(N_SLOTS, len(kinds))
    crf.fit(batches * epochs)
    return PiiModel(kinds, crf)


@cache
def default_pii_model() -> PiiModel:
    """Return a model for unannotated corpora, trained on synthetic sentences in a few seconds."""
    return train_pii_model(generate_synthetic_examples(6000))


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the PII `spans` in each full `text`, and `redacted_text` with each span replaced by a tag like `[EMAIL]`.

    A span has a `kind`, a `start` and an exclusive `end` as zero-based code point offsets, and an `exact` flag that
    marks regex matches. Spans are sorted by start, then by the order of `PII_PATTERNS`. Exact spans of different kinds
    may overlap and are then redacted as one; model spans never overlap another span. A null or empty text has no spans
    and is left unchanged. Rows are processed independently, with no shuffle or deduplication.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def redact_batch(texts: pa.Array) -> dict:
        spans = find_spans(texts, model_broadcast.value)
        redacted = [
            _redact(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ]
        return {"spans": spans, "redacted_text": redacted}

    annotated_docs = with_fields(
        docs, make_text_udf(_RESULT_SCHEMA, redact_batch)(F.make_valid_utf8("text"))
    )
    return annotated_docs.withColumn(
        "redacted_text", F.coalesce("redacted_text", "text")
    )


def find_spans(
    texts: pa.Array, model: PiiModel
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text. Every line is searched, and spans never cross a line break."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    flat_lines = lines_by_text.flatten()
    text_indices = np.repeat(np.arange(len(texts)), lines_by_text.value_lengths())
    offsets = counts_to_offsets(pc.utf8_length(flat_lines).to_numpy() + 1)
    offsets = offsets[:-1] - offsets[lines_by_text.offsets.to_numpy()[text_indices]]
    prefiltered_indices = np.flatnonzero(
        pc.match_substring_regex(flat_lines, _PREFILTER_PATTERN)
    ).tolist()
    lines = flat_lines.to_pylist()

    line_spans = [
        (line_idx, *match.span(), kind, True)
        for kind, (required_substring, pattern, is_valid) in PII_PATTERNS.items()
        for line_idx in prefiltered_indices
        if required_substring in lines[line_idx]
        for match in pattern.finditer(lines[line_idx])
        if is_valid(match[0])
    ]
    candidates = Candidates(lines, [span[:3] for span in line_spans])
    lattice = candidates.lattice(model.field)
    for first, stop, label in model.field.decode(lattice):
        line_idx = np.searchsorted(candidates.bounds, first, "right") - 1
        start, end = (
            np.array([candidates.starts[first], candidates.stops[stop - 1]])
            - candidates.offsets[line_idx]
        )
        line_spans.append((line_idx, start, end, model.kinds[label - 1], False))

    spans = [[] for _ in range(len(texts))]
    for line_idx, start, end, kind, exact in sorted(
        line_spans, key=lambda span: span[:2]
    ):
        offset = offsets[line_idx]
        spans[text_indices[line_idx]].append(
            (kind, int(offset + start), int(offset + end), exact)
        )
    return spans


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
