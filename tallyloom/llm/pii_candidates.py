"""PII candidate span generation and feature extraction, as Column expressions.

All patterns are possessive or bounded, to avoid quadratic backtracking and stack overflows in
Java's regex engine on very long runs of digits or letters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyloom.llm.array_expressions import let, prefix_scan

_CONTEXT_CHARACTERS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Return whether a value has 13 to 19 digits that pass the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


class CandidateGenerator(NamedTuple):
    """A regex rule that generates candidate spans for one kind of PII.

    Attributes:
        needs: a cheaper prefilter regex that must match every text that ``pattern`` matches.
        cue: context keywords that indicate this kind when they precede a span.
        proof: an optional validator for the matched value, used instead of the classifier.
    """

    kind: str
    needs: str
    pattern: str
    cue: str = "(?!)"
    proof: Callable[[Column], Column] | None = None


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_SECRET_CUE = "password|passwd|pwd|passphrase|secret|token|key|bearer|credential"
# Access key prefixes of some well-known services.
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[ops]_|sk[-_]|xox[bp]-)"
_BANK_CUE = "account|acct|iban|card|visa|bank|routing|transfer"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        proof=lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", proof=_is_ip
    ),
    CandidateGenerator("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", proof=_is_card),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        proof=lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "local_phone",
        _DIGIT,
        r"(?<![\w(.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w|\.[0-9])",
        "phone|tel|call|fax|mobile|cell|dial|whatsapp",
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        "ssn|social security|passport|tax|national",
    ),
    CandidateGenerator(
        "account",
        _DIGIT,
        r"\b[0-9]{8,19}\b|\b[0-9]{4}(?:[ -][0-9]{4,6}){2,3}\b",
        _BANK_CUE,
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _BANK_CUE,
    ),
    CandidateGenerator(
        "ipv6",
        "[:=]",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        "ip|address|host|client",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"(?<![\w.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w|\.[0-9])",
        "born|birth|dob",
    ),
    CandidateGenerator(
        "spelled_email",
        r"dot[\]) ]|at[\])]",
        rf"(?<![\w.])[\w.]{{1,64}}+(?: ?[\[(]at[\])] ?| at )[\w-]{{1,63}}+"
        rf"(?:(?:{_DOT}|\.)[a-z]{{2,24}}+){{1,4}}",
        "mail|contact|write|reach",
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{16,}+",
        _SECRET_CUE,
    ),
    CandidateGenerator(
        "secret", _KEY_PREFIX, rf"(?<![\w/+-]){_KEY_PREFIX}[\w/+-]{{16,}}+", _SECRET_CUE
    ),
    CandidateGenerator(
        "secret", "[:=]", r"""(?<=[:=] ?["']?)[^\s"',;:=]{6,}+""", _SECRET_CUE
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
PROVEN_KINDS = tuple(generator.kind for generator in GENERATORS if generator.proof)

# Patterns whose match counts in a candidate are used as features.
_COUNT_PATTERNS = (
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    r"[(\[]",
    "[A-Za-z](?=[0-9])",
)
# Patterns used as binary features of a candidate's format.
_FORMAT_PATTERNS = (
    r"^\p{XDigit}++$",
    f"^{_KEY_PREFIX}",
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}$",
    r"\bdot\b",
    "::",
)
# Context keywords before and after a span that suggest it is not PII.
_NON_PII_BEFORE = (
    r"(?i)\b(?:order|invoice|isbn|sku|part|serial|ticket|version|build|commit|sha[0-9]*|md5|"
    r"checksum|hash|price|total|population|published|updated)\b"
)
_NON_PII_AFTER = (
    r"(?i)^ ?(?:%|(?:usd|eur|dollars|euros|km|kg|bytes|units|people|views)\b)"
)


def _match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches, with offsets derived from cumulative gap and match lengths."""

    def to_spans(values: Column, gaps: Column, ends: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            before = right(gaps[index], lit(_CONTEXT_CHARACTERS))
            return struct(
                lit(generator.kind).alias("kind"),
                (ends[index] - length(value)).alias("start"),
                ends[index].alias("end"),
                value.alias("value"),
                before.alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
                before.rlike(f"(?i)(?<![a-z])(?:{generator.cue})").alias("cued"),
            )

        return transform(values, build_candidate)

    def locate_matches(values: Column, gaps: Column) -> Column:
        deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return let(
            prefix_scan(deltas, lambda a, b: a + b),
            lambda ends: to_spans(values, gaps, ends),
        )

    def build_candidates(values: Column) -> Column:
        candidates = let(
            split(text, generator.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, candidates)

    spans = let(regexp_extract_all(text, lit(generator.pattern), 0), build_candidates)
    return (
        F.filter(spans, lambda c: generator.proof(c["value"]))
        if generator.proof
        else spans
    )


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans as structs of ``kind, start, end, value, before, after, cued``.

    Spans may overlap. Offsets are zero-based, end-exclusive and in code points. Matches that fail
    validation are dropped.
    """
    groups = []
    for prefilter in dict.fromkeys(generator.needs for generator in GENERATORS):
        spans = [_match_spans(text, g) for g in GENERATORS if g.needs == prefilter]
        groups.append(
            when(text.rlike(prefilter), flatten(array_compact(array(*spans))))
        )
    return flatten(array_compact(array(*groups)))


def features(candidate: Column) -> Column:
    """Return an integer feature array encoding a candidate's kind, format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    kind_flags = [
        candidate["kind"] == kind for kind in KINDS if kind not in PROVEN_KINDS
    ]
    shape = [
        length(value),
        _is_card(value),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
    ]
    context = [
        candidate["cued"],
        before.rlike(_NON_PII_BEFORE),
        after.rlike(_NON_PII_AFTER),
        before.rlike("""[:=] ?["']?$"""),
    ]
    return array(*(feature.cast("int") for feature in [*kind_flags, *shape, *context]))
