"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A character-level BiLSTM-CRF scans each text in full to detect
other formats, such as national phone numbers, IPv6 addresses and obfuscated addresses.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import Ragged
from postpulse.llm.pii_examples import Example, generate_synthetic_examples
from postpulse.llm.pii_patterns import (
    Span,
    extract_digits,
    sort_spans,
    is_card_number,
    is_ipv4,
    pattern_spans,
)
from postpulse.llm.pii_tagger import Tagger, train_tagger
from postpulse.llm.tasks import with_text_columns
from postpulse.llm.training import fit_on_executor, sample_texts

_NUM_SYNTHETIC_EXAMPLES = 6_000
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# The tagger cannot verify checksums or numeric ranges, so its spans must also pass these checks.
_PLAUSIBILITY_CHECKS = {
    "email": re.compile(
        r"\w ?(@|[\[(]at[\])]) ?[\w-]++(\.| ?[\[(]dot[\])] ?)\w"
    ).search,
    "ip": lambda value: value.count(":") >= 4
    or value.count(".") == 3
    and is_ipv4(value),
    "card": is_card_number,
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15
    and not value.strip("0123456789+()-./ "),
}


def fit_tagger(
    docs: DataFrame,
    labelled_examples: Iterable[Example] = (),
    max_documents: int = 1_000,
    max_bytes: int = 2 << 20,
    steps: int = 600,
) -> Tagger:
    """Train a PII tagger on a sample of `docs` and any manually `labelled_examples`.

    The sample is limited to `max_documents` texts and `max_bytes` in total. Sampled texts are
    labelled by the regexes and also provide context for synthetic PII in other formats. If there
    are no texts, the tagger is trained on synthetic examples only.
    """
    texts = sample_texts(docs, max_documents, max_bytes).to_strings()
    regex_examples = ((text, pattern_spans(text)) for text in texts)
    examples = [
        *labelled_examples,
        *regex_examples,
        *generate_synthetic_examples(texts, _NUM_SYNTHETIC_EXAMPLES),
    ]
    return fit_on_executor(docs.sparkSession, lambda: train_tagger(examples, steps))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `pattern_spans` (regex matches) and `spans` (regex matches plus tagger detections).

    Offsets are in code points, end-exclusive, and spans are sorted by start and then kind. Rows are
    processed independently, and a null or empty text has no spans. Existing columns with these two
    names are overwritten and all others are preserved. Empty input produces empty output.
    """
    return with_text_columns(
        docs,
        lambda texts: _detect_spans(texts.to_strings(), tagger),
        f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL], merging overlaps.

    All rows, columns and other characters are preserved, and a null text stays null.
    """

    def redact_batch(batch: Ragged) -> list:
        texts = batch.to_strings()
        texts_with_spans = zip(texts, _detect_spans(texts, tagger)[1])
        return [
            [
                _redact_text(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    wrapped_df = docs.select(F.struct("*").alias("row"))
    redacted_df = with_text_columns(
        wrapped_df, redact_batch, "redacted string", source="row.text"
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _detect_spans(
    texts: list[str], tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the regex spans and the combined regex and tagger spans for each text."""
    # Every pattern requires one of these characters, and a substring check is much faster.
    matched = [
        pattern_spans(t) if any(c in t for c in "@0123456789") else [] for t in texts
    ]
    return matched, list(map(_combine_spans, texts, matched, tagger.spans(texts)))


def _combine_spans(text: str, matched: list[Span], tagged: list[Span]) -> list[Span]:
    starts = [span.start for span in matched]
    max_ends = list(accumulate((span.end for span in matched), max, initial=0))
    extra_spans = [
        span
        for span in tagged
        if max_ends[bisect_left(starts, span.end)] <= span.start
        and _PLAUSIBILITY_CHECKS[span.kind](text[span.start : span.end])
    ]
    return sort_spans(matched + extra_spans)


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
