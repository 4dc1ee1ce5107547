"""Detect and redact PII in documents."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.pii.candidates import (
    PREFILTER_PATTERN,
    extract_features,
    find_candidates,
)
from candlewick.llm.pii.model import SpanModel
from candlewick.llm.pii.patterns import KINDS, Span, find_rule_based_spans
from candlewick.llm.rows import sanitize_text

_SCORING_BATCH_SIZE = 10_000
_FINDINGS_TYPE = (
    "array<struct<kind:string,start:long,end:long,certain:boolean,probability:double>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return doc_id and PII spans for each row of ``docs`` (doc_id, text), regardless of its id.

    A span has kind, start and end (code point offsets, end exclusive), certain (true for rule-based
    matches) and probability. Spans are ordered by kind, as in ``KINDS``, then by start. Rule-based
    spans are always kept. Overlapping candidates are resolved by highest probability, then longest
    span, then earliest start.

    Null and empty texts have no spans. Empty input produces no rows; other columns are ignored.
    """

    @F.arrow_udf(_FINDINGS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        findings = {
            row: _detect_spans(text, model) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [findings.get(row, []) for row in range(len(texts))],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return docs.select("doc_id", detect_pii(sanitize_text()).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Null and PII-free texts are unchanged.
    """

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        findings = (
            (row, text, _detect_spans(text, model))
            for row, text in _prefilter_texts(texts)
        )
        redacted = {
            row: _replace(text, spans) for row, text, spans in findings if spans
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())

    return docs.withColumn("text", F.coalesce(redact_pii(sanitize_text()), "text"))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _detect_spans(text: str, model: SpanModel) -> list[tuple]:
    rule_spans = find_rule_based_spans(text)
    # Mark each character as unmatched, in a rule-based span, or in a span accepted by the model.
    unmatched, rule_match, model_match = 0, 1, 2
    mask = bytearray(len(text))
    for _, start, end in rule_spans:
        mask[start:end] = bytes([rule_match]) * (end - start)

    candidates = (
        span
        for span in find_candidates(text)
        if unmatched in mask[span.start : span.end]
    )
    accepted: list[tuple[float, Span]] = []
    while spans := list(islice(candidates, _SCORING_BATCH_SIZE)):
        probs = model.probabilities(
            np.array([extract_features(text, span) for span in spans])
        ).tolist()
        scored = zip(probs, spans)
        accepted += [
            (p, span) for p, span in scored if p >= model.thresholds[span.kind]
        ]
    accepted.sort(
        key=lambda pair: (-pair[0], pair[1].start - pair[1].end, pair[1].start)
    )

    findings = [(*span, True, 1.0) for span in rule_spans]
    for prob, (kind, start, end) in accepted:
        if model_match not in mask[start:end]:
            mask[start:end] = bytes([model_match]) * (end - start)
            findings.append((kind, start, end, False, prob))
    return sorted(findings, key=lambda span: (KINDS.index(span[0]), *span[1:3]))


def _replace(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(findings, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
