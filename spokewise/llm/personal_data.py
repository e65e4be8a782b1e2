"""PII detection and redaction, using regex patterns for structured PII and a trained tagger for the rest."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.llm import crf
from spokewise.llm.columns import null_to_empty
from spokewise.llm.patterns import pattern_spans
from spokewise.llm.texts import apply_text_udf

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_CHARACTERS = 2_000

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


def fit_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2: float = 0.1,
    steps: int = 60,
) -> crf.Crf:
    """Train a CRF on ``text`` and ``spans``, an array of ``kind``, ``start`` and exclusive ``end`` in code points.

    Examples should be sentences or short passages. Up to ``max_examples`` are sampled by hash, excluding those longer
    than ``MAX_EXAMPLE_CHARACTERS``. Null texts are treated as empty, and null or incomplete spans are ignored. A tagger
    trained without any spans predicts none.
    """
    examples = (
        labelled.select(null_to_empty("text").alias("text"), "spans")
        .filter(F.length("text") <= MAX_EXAMPLE_CHARACTERS)
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_examples)
    )
    raw_spans = [
        [(span.kind, span.start, span.end) for span in row.spans or () if span]
        for row in examples
    ]
    valid_spans = [[span for span in spans if None not in span] for spans in raw_spans]
    return crf.fit([row.text for row in examples], valid_spans, l2, steps)


def with_pii_spans(docs: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Add the PII ``spans`` (``kind``, ``start``, ``end``, ``learned``) detected in ``text``, without a shuffle.

    Pattern spans come first, in ``PATTERN_KINDS`` order, and are always kept. Tagger spans follow, sorted by kind and
    start, unless fully covered by pattern spans. Null and empty texts have no spans; duplicate rows get the same spans.
    """

    def detect_spans(texts: list[str]) -> pa.Array:
        return pa.array(
            map(_collect_spans, texts, crf.decode(tagger, texts)), _ARROW_SPANS_TYPE
        )

    return docs.withColumn("spans", apply_text_udf(detect_spans, _SPANS_TYPE, "text"))


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans produce a single placeholder."""
    fields = ("start", "end", "kind")
    sorted_spans = F.sort_array(
        F.transform(spans, lambda span: F.struct(*[span[name] for name in fields]))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = F.concat(
            acc["text"], gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        redacted = F.when(span["start"] >= acc["end"], appended).otherwise(acc["text"])
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _collect_spans(
    text: str, learned: list[crf.Span]
) -> list[tuple[str, int, int, bool]]:
    regex_spans = pattern_spans(text)
    covered = bytearray(len(text) if learned else 0)
    for _, start, end in regex_spans if learned else ():
        covered[start:end] = b"\x01" * (end - start)
    tagger_spans = sorted(
        (kind, start, end) for kind, start, end in learned if 0 in covered[start:end]
    )
    return [(*span, False) for span in regex_spans] + [
        (*span, True) for span in tagger_spans
    ]
