"""Detection and masking of personal data (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. All patterns run in linear time, and only on lines that
contain a digit or an at sign. No shuffle is required.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from habitlens.llm import checksums
from habitlens.llm.blocks import map_texts

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_CANDIDATE_LINE_SUFFIX_PATTERN = regex.compile(r"[0-9@][^\n]*")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII kind. Validated ``base`` spans bypass the score threshold."""

    kind: str
    pattern: "regex.Pattern"
    confirms: Callable[[str], bool]
    score: float
    context: str
    base: bool = False


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

# IBAN lengths by country (ISO 13616). The length determines where an IBAN written in groups ends,
# regardless of the text that follows it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_KNOWN_LENGTH_IBAN_PATTERN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the start of a run of local-part characters or at the end of the previous match.
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        0.8,
        "contact correo courriel email kontakt mail write",
        base=True,
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        checksums.is_ip_address,
        0.6,
        "address adresse client host ip login server",
        base=True,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        checksums.is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        checksums.is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        regex.compile(
            rf"\b(?=[A-Z][A-Z][0-9])(?:{_KNOWN_LENGTH_IBAN_PATTERN}|[A-Z][A-Z][0-9][0-9]"
            r"(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
            r"(?: [0-9]{1,3})?))\b"
        ),
        checksums.passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "loose_card",
        # Card numbers with 13 digits, dot separators, or adjacent numbers such as a date.
        regex.compile(
            r"\b(?:4[0-9]{12}|[2-6][0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
        ),
        checksums.passes_luhn,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing",
        regex.compile(r"\b[0-9]{9}\b"),
        checksums.is_routing_number,
        0.3,
        "aba bank routing transit",
    ),
    Recognizer(
        "ssn",
        regex.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        checksums.is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w+])(?:\([0-9]{3,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b"
        ),
        checksums.is_phone_number,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        regex.compile(r"""[=:] ?["']?\K[A-Za-z0-9_+/-]{20,}+"""),
        checksums.looks_random,
        0.3,
        "apikey auth bearer key password secret token",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


_SPAN_FIELD_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
_SPANS_ARROW_TYPE = pa.list_(pa.struct(zip(Span._fields, _SPAN_FIELD_TYPES)))


def find_personal_data(
    docs: DataFrame, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the result of ``find_spans`` on the full text.

    Null and empty texts have no spans. Rows are processed independently, so IDs and duplicates have
    no effect, and empty input returns no rows. An existing ``spans`` column is overwritten.
    """

    def find_batch_spans(texts: pa.Array) -> list[list[Span]]:
        return [find_spans(value, threshold) for value in texts.to_pylist()]

    return docs.withColumn(
        "spans", map_texts(find_batch_spans, _SPANS_ARROW_TYPE, text)
    )


def mask_personal_data(
    docs: DataFrame, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``; null text becomes empty."""

    def mask_batch(texts: pa.Array) -> list[str]:
        return [
            mask_spans(value, find_spans(value, threshold))
            for value in texts.to_pylist()
        ]

    return docs.withColumn(text, map_texts(mask_batch, pa.string(), text))


def find_spans(text: str, threshold: float = 0.5) -> list[Span]:
    """Return PII spans sorted by start offset, with ties in ``RECOGNIZERS`` order.

    Each recognizer takes its leftmost non-overlapping matches; a match that fails validation is
    discarded entirely. Non-base spans must score at least ``threshold``, and are omitted if an
    earlier span covers them.
    """
    candidates = [
        span
        for line in _find_candidate_lines(text)
        for span in _find_validated_spans(text, *line)
    ]
    spans, max_end = [], 0
    for span in sorted(candidates, key=lambda span: span.start):
        if span.base or (span.score >= threshold and span.end > max_end):
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE_LINE_SUFFIX_PATTERN.finditer(text):
        yield text.rfind("\n", 0, match.start()) + 1, match.end()


def _find_validated_spans(text: str, line_start: int, line_end: int) -> Iterator[Span]:
    for recognizer in RECOGNIZERS:
        for match in recognizer.pattern.finditer(text, line_start, line_end):
            if recognizer.confirms(match[0]):
                start, end = match.span()
                left_context = text[max(start - CONTEXT_BEFORE, 0) : start]
                context = f"{left_context} {text[end : end + CONTEXT_AFTER]}".lower()
                context_words = set(_CONTEXT_WORD_PATTERN.findall(context))
                has_positive_context = not context_words.isdisjoint(
                    recognizer.context.split()
                )
                has_negative_context = not context_words.isdisjoint(
                    NEGATIVE_CONTEXT_WORDS
                )
                score = round(
                    recognizer.score
                    + CONTEXT_WEIGHT * (has_positive_context - has_negative_context),
                    2,
                )
                yield Span(
                    recognizer.kind, start, end, min(score, 1.0), recognizer.base
                )
