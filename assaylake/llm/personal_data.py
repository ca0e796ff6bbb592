"""Detect personal data (PII) using built-in Spark functions, with no Python UDFs and no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context
words raise or lower each span's score. Email addresses, IP addresses, card numbers and
international phone numbers are distinctive enough to be reported in any context; types that
resemble ordinary numbers require a checksum or a context keyword.

The patterns use possessive quantifiers and match only from the start of a character run, so they
run in linear time and without stack growth on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Keywords suggesting that a number is a placeholder or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "example|exemple|sample|dummy|version|isbn|sku|serial|invoice|facture|lot"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it repeatedly inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return _total(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0


def _mod_97(code: Column) -> Column:
    """Compute `code` modulo 97, mapping the letters A-Z to 10-35."""

    def update_remainder(acc: Column, char: Column) -> Column:
        code_point = F.ascii(char)
        as_letter = acc * 100 + code_point - ord("A") + 10
        as_digit = acc * 10 + code_point - ord("0")
        return F.when(code_point >= ord("A"), as_letter).otherwise(as_digit) % 97

    return F.aggregate(F.split(code, ""), F.lit(0), update_remainder)


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & _passes_luhn(digits)

    return lambda span: _let(_digits(span), is_valid)


def _is_ip(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(span: Column) -> Column:
    return F.length(_digits(span)).between(10, 15)


def _is_iban(span: Column) -> Column:
    return (
        _mod_97(F.regexp_replace(F.replace(span, F.lit(" ")), "^(....)(.*)", "$2$1"))
        == 1
    )


def _is_nir(span: Column) -> Column:
    """Validate a French social security number: it must end in 97 - (other digits mod 97)."""
    compact = F.replace(span, F.lit(" "))
    corsica_mapped = F.replace(
        F.replace(compact, F.lit("2A"), F.lit("19")), F.lit("2B"), F.lit("18")
    )
    return 97 - _mod_97(F.substring(corsica_mapped, 1, 13)) == F.substring(
        compact, 14, 2
    ).cast("int")


def _is_ssn(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Detector:
    """Detection rule for one PII type. Texts that lack the `needs` character are skipped."""

    kind: str
    pattern: str
    score: float
    context: str
    confirms: Callable[[Column], Column] = F.isnotnull
    needs: str = ""


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = "card|carte|visa|mastercard|amex|credit|crédit|karte|tarjeta"
_PHONE_CONTEXT_WORDS = (
    "phone|tel|tél|téléphone|telefon|teléfono|mobile|portable|call|fax"
)

BASIC_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mail|courriel|contact|correo",
        needs="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        "ip|host|server|client",
        _is_ip,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.8,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(14, 19),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
        needs="+",
    ),
)

DETECTORS = (
    *BASIC_DETECTORS,
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        "iban|account|bank|banque|compte|konto|cuenta",
        _is_iban,
    ),
    Detector(
        "nir",
        r"\b[12] ?[0-9]{2} ?[0-9]{2} ?(?:[0-9]{2}|2[AB]) ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}\b",
        0.6,
        "nir|insee|sécu|sécurité sociale|vitale",
        _is_nir,
    ),
    Detector(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        "ssn|social security",
        _is_ssn,
        "-",
    ),
    Detector(
        "short_card",
        r"\b4[0-9]{12}\b",
        0.3,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13, 13),
        "4",
    ),
    Detector(
        "national_phone",
        r"(?<![0-9+][ .-])(?<![\w+(])"
        r"(?:0[1-9](?:[ .]?[0-9]{2}){4}|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the `spans` column with the PII detected anywhere in `text`.

    Each span has a `kind`, a `score`, and zero-based `start` and exclusive `end` offsets in code
    points. Spans are sorted by start, then by detector order. Spans of the same kind never overlap,
    and substrings of a match that fails validation are not retried. Null or empty texts have no
    spans. Rows are processed independently, so ids and duplicates do not affect the result.
    """
    text = F.coalesce("text", F.lit(""))
    detected = [
        _detect_spans(text, detector, index) for index, detector in enumerate(detectors)
    ]
    above_threshold = F.filter(
        F.concat(*detected), lambda span: span["score"] >= min_score
    )
    sorted_spans = F.transform(
        F.sort_array(above_threshold), lambda span: span.dropFields("place")
    )
    return docs.withColumn("spans", sorted_spans)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `<kind>`, merging overlapping spans. Null text returns null."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.concat(acc["text"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.when(span["start"] >= acc["end"], masked)
            .otherwise(acc["text"])
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _detect_spans(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return a detector's validated spans, with offsets from cumulative match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            fields = {
                "start": end - F.length(matches[index]),
                "place": F.lit(detector_index),
                "end": end,
                "kind": F.lit(detector.kind),
                "score": _score_with_context(detector, gaps[index], gaps[index + 1]),
            }
            columns = [value.alias(name) for name, value in fields.items()]
            return F.when(detector.confirms(matches[index]), F.struct(*columns))

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(F.transform(_prefix_sums(strides), build_span))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = _let(
            F.split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    detected = _let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), build_spans_if_matched
    )
    return F.coalesce(F.when(text.contains(detector.needs), detected), F.array())


def _score_with_context(detector: Detector, before: Column, after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    adjustment = CONTEXT_BONUS * has_keyword(
        detector.context
    ) - CONTEXT_PENALTY * has_keyword(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(detector.score + adjustment, F.lit(1.0)), 2)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling, since appending would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, index: x + F.zeroifnull(F.get(sums, index - offset))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))))
        return F.aggregate(levels, values, scan_step)

    return _let(numbers, scan)
