"""Detect and redact PII row by row, using only Spark built-in functions and no shuffle.

A regular expression finds candidate spans, a validator checks their checksum or structure, and
context words raise or lower their score. No pattern backtracks over more than one candidate, so
run time is linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.columns import let, running, text_or_empty

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_BLOCK_CHARACTERS = 256
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2
_SPANS_SCHEMA = "array<struct<start:int, rank:int, end:int, kind:string, score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. The pattern must not match the empty string."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_extract_all(candidate, F.lit("[0-9]"), 0).cast("array<int>")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda candidate: F.size(_extract_digits(candidate)).between(
        min_digits, max_digits
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def _is_card(candidate: Column) -> Column:
    """Check that the candidate has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    checksum = _array_sum(
        F.transform(F.reverse(_extract_digits(candidate)), luhn_value)
    )
    return _digit_count_validator(14, 19)(candidate) & (checksum % 10 == 0)


def _is_ip(candidate: Column) -> Column:
    octets = F.split(candidate, r"\.")
    return F.forall(
        octets, lambda octet: F.ifnull(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_iban(candidate: Column) -> Column:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum.

    The country code and check digits are moved to the end, and A to Z are mapped to 10 to 35.
    """

    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97
        )

    rotated = F.regexp_replace(F.replace(candidate, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_routing_number(candidate: Column) -> Column:
    """Validate a US bank routing number's checksum, which uses repeating weights 3, 7 and 1."""
    weighted = F.zip_with(
        _extract_digits(candidate), F.lit([3, 7, 1] * 3), lambda a, b: a * b
    )
    return _array_sum(weighted) % 10 == 0


def _is_social_security_number(candidate: Column) -> Column:
    """Reject SSNs that are never issued: those with an all-zero group or area 666 or 900 to 999."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
_COMMERCE_CONTEXT_WORDS = ("invoice", "isbn", "order", "serial", "tracking")

# These four high-confidence recognizers score at least MIN_SCORE regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        score=0.9,
        supporting=("contact", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        score=0.75,
        supporting=("address", "client", "host", "ip", "login", "server"),
        doubting=("build", "release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        score=0.8,
        supporting=("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
        doubting=_COMMERCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(10, 15),
        score=0.75,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
)

# Recognizers with a base score below MIN_SCORE need a supporting context word to reach it.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        score=0.9,
        supporting=("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        score=0.4,
        supporting=("social security", "ssn", "taxpayer"),
        doubting=_COMMERCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        _is_routing_number,
        score=0.3,
        supporting=("aba", "routing", "transit"),
        doubting=_COMMERCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _digit_count_validator(10, 11),
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_COMMERCE_CONTEXT_WORDS,
    ),
)


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text as an array sorted by ``start``, then ``rank``.

    Each span has ``start`` and ``end`` offsets in code points (zero-based, end-exclusive), a
    ``kind``, a ``score`` of at most 1, and its recognizer's ``rank``. Candidates of one kind are
    leftmost, non-overlapping matches; substrings of a candidate that fails validation are not
    retried. Spans of different kinds may overlap. Null or empty text has no spans.
    """

    def find_all_spans(full_text: Column) -> Column:
        return F.concat(
            *(
                _find_spans(full_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )

    spans = let(text_or_empty(text), find_all_spans)
    return F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. All rows, including duplicates, and
    all other columns are preserved. Null text and text without spans are left unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, text).otherwise(_redact_spans(text, spans))

    return documents.withColumn(
        "text", let(pii_spans(text, recognizers, min_score), redact)
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(i: Column, ends: Column) -> Column:
            return F.struct(
                (ends[i + 1] - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        indices = F.sequence(F.lit(0), F.size(matches) - 1)
        valid_indices = F.filter(indices, lambda i: recognizer.is_valid(matches[i]))
        end_offsets = running(lengths, lambda acc, length: acc + length)
        return let(
            end_offsets,
            lambda ends: F.transform(valid_indices, lambda i: build_span(i, ends)),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(_CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(before, context_size), F.left(after, context_size)
    )
    score = F.lit(recognizer.score)
    for words, weight in (
        (recognizer.supporting, _CONTEXT_BOOST),
        (recognizer.doubting, -_CONTEXT_PENALTY),
    ):
        if words:
            word_pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{word_pattern})\b"), weight
            ).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, working in blocks because ``substring`` scans from the start."""

    def rebuild_text(blocks: Column, prev_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end)
            )
            block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substring(block_text, start % _BLOCK_CHARACTERS + 1, end - start)

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_disjoint = span["start"] >= prev_ends[i]
            return F.when(
                is_disjoint, F.concat(slice_text(prev_ends[i], span["start"]), tag)
            )

        suffix = slice_text(F.element_at(prev_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    # Running maximum of the end offsets of the preceding spans.
    max_ends = running(spans["end"], lambda acc, end: F.greatest(acc, end))
    text_blocks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0
    )
    return let(
        text_blocks,
        lambda blocks: let(max_ends, lambda prev_ends: rebuild_text(blocks, prev_ends)),
    )
