"""Detect and redact personally identifiable information (PII) using only native Spark expressions.

For each PII type, a regex finds candidate spans and a validator checks them. A valid span starts with the
type's base score, is adjusted for nearby context words, and is reported if it meets the score threshold.

Runtime is proportional to text length, even on adversarial input: the patterns never backtrack or
restart inside a run, and no step scans from the start of the text to find a position.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import select_id_and_text, let, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
SUPPORT, DOUBT = 0.35, 0.2
# Context words suggesting that a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "order",
    "invoice",
    "part",
    "doi",
)
SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def extract_digits(match: Column) -> Column:
    """Strip everything except the digits 0-9 from a match."""
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum ends in 0."""

    def weight_digit(digit: Column, idx: Column) -> Column:
        weighted = digit.cast("int") * (1 + idx % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return _sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end and A-Z as 10-35, it equals 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_routing_check(digits: Column) -> Column:
    """Validate a US bank routing number: with repeating weights 3, 7, 1, the digit sum ends in 0."""
    weights = F.lit([3, 7, 1])
    return (
        _sum(
            F.transform(
                F.split(digits, ""),
                lambda digit, idx: digit.cast("int") * weights[idx % 3],
            )
        )
        % 10
        == 0
    )


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.length(extract_digits(match)).between(min_digits, max_digits)


def _is_card(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.when(
        _has_digits(min_digits, max_digits)(match), passes_luhn(extract_digits(match))
    )


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    is_compressed = match.rlike("^[^:]+(:[^:]+)*::[^:]+(:[^:]+)*$")
    return F.when(
        match.contains("::"), is_compressed & n_groups.between(3, 7)
    ).otherwise(n_groups == 8)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Only texts that match the cheap prefilter regex ``clue`` are searched."""

    kind: str
    pattern: str
    clue: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]


_DIGIT = "[0-9]"
_LOCAL_NUMBER = r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ADDRESS_WORDS = ("ip", "ipv4", "ipv6", "address", "host", "client", "login")
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# These base scores are high enough that context can never lower a valid span below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: F.lit(True),
        0.9,
        ("email", "e-mail", "mailto", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGIT,
        _is_ipv4,
        0.75,
        _ADDRESS_WORDS,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _DIGIT, _is_card(14, 19), 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        _has_digits(10, 15),
        0.75,
        _PHONE_WORDS,
    ),
)
# These are context-dependent: those below MIN_SCORE need a supporting word, and negative words count against the rest.
# card_number and phone_number catch what the high-confidence recognizers miss when another number follows directly.
HEURISTIC_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        _DIGIT,
        passes_mod97,
        0.9,
        ("iban", "account"),
    ),
    Recognizer(
        "card_number",
        r"(?<![\w.])(?:4[0-9]{12}|[0-9]{14,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))\b",
        _DIGIT,
        _is_card(13, 19),
        0.55,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone_number",
        rf"\+[0-9]{{1,3}}[ .-]?{_LOCAL_NUMBER}\b",
        _DIGIT,
        _has_digits(10, 15),
        0.55,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?\w)",
        _DIGIT,
        _is_ipv6,
        0.6,
        _ADDRESS_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        _DIGIT,
        _is_valid_ssn,
        0.55,
        ("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        r"(?<!\w)[0-9]{9}\b",
        _DIGIT,
        passes_routing_check,
        0.3,
        ("routing", "aba"),
    ),
    Recognizer(
        "local_phone",
        rf"(?<![\w+.-]){_LOCAL_NUMBER}(?![.-]?\w)",
        _DIGIT,
        _has_digits(9, 12),
        0.3,
        _PHONE_WORDS,
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + HEURISTIC_RECOGNIZERS


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    high_confidence: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS,
    heuristic: Sequence[Recognizer] = HEURISTIC_RECOGNIZERS,
) -> Column:
    """Return the PII spans in ``text`` as ``SPANS_TYPE``, sorted by start and then by ``rank`` (recognizer order).

    Positions are zero-based code point offsets with an exclusive end. Each recognizer takes its leftmost
    non-overlapping matches, and substrings of a match that fails validation are not retried. Spans from
    ``high_confidence`` recognizers may overlap. A ``heuristic`` span nested inside another span is dropped.
    """
    ranked_recognizers = list(enumerate([*high_confidence, *heuristic]))

    def find_spans(text: Column) -> Column:
        spans_by_prefilter: dict[str, list[Column]] = {}
        for rank, recognizer in ranked_recognizers:
            spans_by_prefilter.setdefault(recognizer.clue, []).append(
                _apply_recognizer(text, recognizer, rank)
            )
        candidates = [
            F.when(text.rlike(prefilter), F.concat(*spans)).otherwise(_empty_spans())
            for prefilter, spans in spans_by_prefilter.items()
        ]
        return F.sort_array(
            F.filter(F.concat(*candidates), lambda span: span.score >= min_score)
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, idx: (span.rank < len(high_confidence))
                | (span.end > max_ends[idx]),
            ),
        )

    return let(let(text, find_spans), drop_nested_spans)


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return (doc_id, spans) for every row of ``docs``, including duplicates; see ``find_pii_spans``.

    Null or empty text has no spans, null ids pass through, and other columns are ignored.
    """
    # Wrapping the spans in a generator evaluates them once, regardless of downstream projections and filters.
    spans = F.explode(F.array(find_pii_spans(F.col("text"), min_score)))
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged."""
    # UTF-32 allows constant-time indexing. An explicit BOM prevents a U+FEFF in the text from being read as one.
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")

    def build_redacted_text(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    byte_order_mark,
                    F.substring(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, idx: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[idx],
                F.concat(slice_text(max_ends[idx], span.start), placeholder),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32) / 4).cast("int")
        )
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        redacted = let(
            F.encode(text, "UTF-32"),
            lambda utf32: let(
                _running_max_end(spans),
                lambda max_ends: build_redacted_text(spans, max_ends, utf32),
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact)


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact PII in the ``text`` column, preserving all rows and columns of ``docs``. Null text stays null."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), find_pii_spans(text_or_empty(), min_score))
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's validated spans, deriving positions and context from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            fields = {
                "start": end - F.length(matches[idx]),
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(recognizer.kind),
                "score": _score_match(recognizer, gaps[idx], gaps[idx + 1]),
            }
            return F.when(
                recognizer.confirms(matches[idx]),
                F.struct(*[fields[name].alias(name) for name in fields]),
            )

        segment_lengths = F.transform(
            matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
        )
        return F.array_compact(
            F.transform(_prefix_scan(segment_lengths, lambda a, b: a + b), build_span)
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(_empty_spans())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat(
        F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS),
        F.lit(" "),
        after[1:CONTEXT_CHARS],
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
                "int"
            )
            if words
            else F.lit(0)
        )

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.supporting_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride each pass to take O(n log n) steps instead of O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, idx: F.when(
                idx >= stride, combine(value, acc[idx - stride])
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        n_bits = F.length(F.bin(F.size(initial)))
        return F.aggregate(F.sequence(F.lit(0), n_bits - 1), initial, scan_step)

    return let(values, scan)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)
