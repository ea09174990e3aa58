"""Detection and redaction of PII: email addresses, IP addresses, card numbers and phone numbers.

Validated regex matches provide the *base* spans, which are always kept. A character-level tagger scans each full text
and adds what the patterns miss: other formats, mistyped card numbers, and adjacent numbers with no clear separator.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snaplens.llm.batches import apply_chunked_udf, whole_text
from snaplens.llm.pii_examples import generate_examples, sample_excerpts
from snaplens.llm.pii_patterns import (
    PII_PREFILTER_PATTERN,
    PII_KINDS,
    find_pattern_spans,
)
from snaplens.llm.tagger import Span, Tagger
from snaplens.llm.tagger_training import TrainingSettings, train_tagger
from snaplens.llm.words import to_code_points

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
        }
    )
)

_CHUNK_BYTES = 600_000


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add `spans` as weak labels for unlabelled data: the base spans, plus card numbers with an invalid check digit.

    Replaces any existing `spans` column. All rows are kept, including duplicates. Null or empty texts have no spans.
    """
    return docs.withColumn(
        "spans", apply_chunked_udf(_pattern_labels, _SPANS_SCHEMA, whole_text("text"))
    )


def fit_tagger_to_patterns(
    docs: DataFrame,
    max_excerpts: int = 12_000,
    settings: TrainingSettings = TrainingSettings(),
) -> Tagger:
    """Combine `label_by_patterns` and `fit_pii_tagger` in one step, so each task needs one Python worker instead of two."""
    pools = sample_excerpts(docs, max_excerpts, _pattern_labels)
    return train_tagger(
        generate_examples(pools, settings.seed), len(PII_KINDS), settings
    )


def fit_pii_tagger(
    labelled_docs: DataFrame,
    max_excerpts: int = 12_000,
    settings: TrainingSettings = TrainingSettings(),
) -> Tagger:
    """Train on up to `max_excerpts` short excerpts of rows with `text` and `spans`, an array of (kind, start, end).

    Null and empty texts provide no training signal, duplicate rows count once, and other columns are ignored. If the
    input is empty, the tagger is trained on synthetic values only.
    """
    pools = sample_excerpts(labelled_docs, max_excerpts)
    return train_tagger(
        generate_examples(pools, settings.seed), len(PII_KINDS), settings
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace `spans`: the (kind, start, end, is_base) of all detected PII, sorted by kind and then start.

    Offsets are in code points, and the end is exclusive. Base spans of different kinds may overlap; tagger spans never
    overlap any other span. Rows are processed independently, without a shuffle, and null or empty texts have no spans.
    Duplicate rows get identical spans, and empty input yields an empty result.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return _to_span_array(_detect_spans(texts, tagger))

    return docs.withColumn(
        "spans",
        apply_chunked_udf(
            find_spans, _SPANS_SCHEMA, whole_text("text"), limit=_CHUNK_BYTES
        ),
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as [EMAIL]. Overlapping spans are merged.

    Null texts stay null. All rows, including duplicates, and all other columns are preserved.
    """
    inputs = (whole_text("text"), docs["text"].isNull())
    return docs.withColumn(
        "text",
        apply_chunked_udf(
            partial(_redact, tagger), "string", *inputs, limit=_CHUNK_BYTES
        ),
    )


def _base_spans(texts: pa.Array, checksums: bool = True) -> list[list[Span]]:
    flagged_texts = zip(
        texts,
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist(),
        strict=True,
    )
    return [
        find_pattern_spans(text.as_py(), checksums) if may_match else []
        for text, may_match in flagged_texts
    ]


def _pattern_labels(texts: pa.Array) -> pa.Array:
    return _to_span_array(
        [
            [(span, True) for span in spans]
            for spans in _base_spans(texts, checksums=False)
        ]
    )


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple[Span, bool]]]:
    """Return the (span, is_base) pairs of each text. The tagger adds only ranges that no base span covers."""
    code_points, offsets = to_code_points(texts)
    spans_by_text = [[(span, True) for span in spans] for spans in _base_spans(texts)]
    base_mask = bytearray(len(code_points))
    for text_offset, spans in zip(offsets.tolist(), spans_by_text, strict=False):
        for span, _ in spans:
            base_mask[text_offset + span.start : text_offset + span.end] = b"\1" * (
                span.end - span.start
            )

    for text_index, (kind, start, end) in tagger.find(code_points, offsets):
        text_offset = int(offsets[text_index])
        for gap in re.finditer(
            rb"\0+", base_mask[text_offset + start : text_offset + end]
        ):
            gap_start = text_offset + start + gap.start()
            gap_end = text_offset + start + gap.end()
            non_blank = gap_start + np.flatnonzero(
                code_points[gap_start:gap_end] > ord(" ")
            )
            if any(chr(code_point).isalnum() for code_point in code_points[non_blank]):
                spans_by_text[text_index].append(
                    (
                        Span(
                            kind,
                            int(non_blank[0]) - text_offset,
                            int(non_blank[-1]) + 1 - text_offset,
                        ),
                        False,
                    )
                )
    return [sorted(spans) for spans in spans_by_text]


def _to_span_array(spans_by_text: list[list[tuple[Span, bool]]]) -> pa.Array:
    rows = [
        [
            (PII_KINDS[kind], start, end, is_base)
            for (kind, start, end), is_base in spans
        ]
        for spans in spans_by_text
    ]
    return pa.array(rows, _SPANS_ARROW_TYPE)


def _redact(tagger: Tagger, texts: pa.Array, was_null: pa.Array) -> pa.Array:
    redacted = []
    for text, spans in zip(
        texts.to_pylist(), _detect_spans(texts, tagger), strict=True
    ):
        parts, cursor = [], 0
        for span, _ in sorted(spans, key=lambda detection: detection[0].start):
            if span.start >= cursor:
                parts += [
                    text[cursor : span.start],
                    f"[{PII_KINDS[span.kind].upper()}]",
                ]
            cursor = max(cursor, span.end)
        redacted.append("".join(parts) + text[cursor:])
    return pa.array(redacted, pa.string(), mask=was_null.to_numpy(zero_copy_only=False))
