"""Synthetic training data for the span classifier, for use when no annotated text is available.

The same value formats appear both as PII and as hard negatives, so the trees have to learn which
formats are unambiguous and which depend on context.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    transform,
    try_element_at,
    xxhash64,
)

# Each of these placeholders in a mask is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "%": "0123456789abcdef",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}


class _Template(NamedTuple):
    """Pipe-delimited prefix, value mask and suffix choices. ``kind`` is None for non-PII."""

    kind: str | None
    leads: str
    masks: str
    tails: str = "|.|, thanks| and so on| for now"


_NEUTRAL_PREFIXES = "|it is |see |that was |with |note: |and then "
_NON_PII_PREFIXES = "order |invoice no. |part |serial: |ticket |sku=|ISBN |build "
_PHONES = "(###) ###-####|###-###-####|###.###.####"
_LOOSE_PHONES = (
    "##########|0## #######|0# ## ## ## ##|###-####|0#### ######|### ### ####"
)
_ACCOUNTS = "########|##########|############|#### #### #### ####|################"
_DATES = "19##-0#-1#|1#/0#/19##|2#.0#.19##|#/#/##"
_HASHES = "|".join("%" * length for length in (16, 18, 24, 32, 40, 64))
_PASSWORDS = f"{_HASHES}|********#|^~~~~~##!|~~~~~~#|************#***********"
_KEYS = f"AKIA{'&' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}|xoxb-####-{'*' * 24}"
_NUMBERS = (
    f"{_LOOSE_PHONES}|{_ACCOUNTS}|#########|######|19##-20##|## ## ##|### ### ###"
)

_TEMPLATES = (
    _Template("local_phone", _NEUTRAL_PREFIXES, _PHONES),
    _Template(
        "local_phone",
        "call |phone: |Tel. |mobile is |fax ",
        f"{_PHONES}|{_LOOSE_PHONES}",
    ),
    _Template("national_id", _NEUTRAL_PREFIXES, "###-##-####"),
    _Template(
        "national_id",
        "SSN |passport no. |tax id: ",
        "###-##-####|#########|### ## ####",
    ),
    _Template("account", "account |card number: |my Visa is |acct=", _ACCOUNTS),
    # Test card numbers published by payment processors; they pass the Luhn check.
    _Template(
        "account",
        _NEUTRAL_PREFIXES,
        "4111111111111111|5555 5555 5555 4444|378282246310005",
    ),
    _Template(
        "iban",
        f"{_NEUTRAL_PREFIXES}|IBAN: |transfer to ",
        "DE## #### #### #### #### ##|GB##^^^^##############|NL## ^^^^ #### #### ##",
    ),
    _Template(
        "ipv6",
        f"{_NEUTRAL_PREFIXES}|client |IP address ",
        "%%%%:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%|2001:db8::%%%%:%%|fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    _Template("birth_date", "born on |DOB: |date of birth |was born ", _DATES),
    _Template(
        "spelled_email",
        f"{_NEUTRAL_PREFIXES}|mail |contact ",
        "~~~~ [at] ~~~~~ [dot] com|~~.~~~~~(at)~~~~.org|~~~~~## at ~~~~~~ dot co dot uk|"
        "~~~ at ~~~~~ dot net",
    ),
    _Template(
        "secret",
        "password=|pwd: |api_key=|secret = |Token: ",
        _PASSWORDS,
        "| and so on",
    ),
    _Template("secret", 'token = "|"password": "|SECRET_KEY="', _PASSWORDS, '"|",'),
    _Template(
        "secret", "Bearer |the key is ", "************#***********|" + "*" * 39 + "#"
    ),
    _Template("secret", _NEUTRAL_PREFIXES, _KEYS),
    _Template(None, _NEUTRAL_PREFIXES, _NUMBERS),
    _Template(None, _NEUTRAL_PREFIXES, _NUMBERS, " USD| people| km| bytes| views"),
    _Template(None, _NON_PII_PREFIXES, f"{_NUMBERS}|^^##^^^^####"),
    _Template(None, _NON_PII_PREFIXES, f"{_PHONES}|###-##-####"),
    _Template(
        None,
        f"{_NEUTRAL_PREFIXES}|published |updated: |on ",
        f"{_DATES}|#.##.##|1#:##:##",
    ),
    _Template(None, f"{_NEUTRAL_PREFIXES}|commit |sha256: |md5=|checksum ", _HASHES),
    _Template(
        None,
        "name=|title: |key: |token: |mode = |https:",
        "~~~~~~~|^~~~~~~~|//~~~~.org/~~",
    ),
    _Template(
        None, "id=|file: |model: |page=", "~~~~~~#|~~~~_##.~~~|^~~~~~##|********#"
    ),
    _Template(
        None,
        _NEUTRAL_PREFIXES,
        "~~~~~-~~~~~~-20##-~~~~|~~~/~~~~#/~~~~~~_~~|~~~~~~~~~~~~#~~~~~",
    ),
    _Template(None, _NEUTRAL_PREFIXES, "look at ~~~~~~.com|~~~~~ at ~~~~.~~~~~~"),
)


def _choose_by_hash(choices: Column, *salt: Column) -> Column:
    return get(choices, pmod(xxhash64("id", *salt), size(choices)).cast("int"))


def generate_synthetic_examples(spark: SparkSession, count: int = 5_000) -> DataFrame:
    """Generate deterministic rows of ``text`` and annotated ``spans`` of ``kind, start, end``."""
    templates = array(*(lit(list(template)) for template in _TEMPLATES))
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))
    sampled = spark.range(count).select(
        "id", _choose_by_hash(templates).alias("template")
    )
    prefix, mask, suffix = (
        _choose_by_hash(split(col("template")[n], r"\|"), lit(n)) for n in (1, 2, 3)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = split(try_element_at(alphabets, char), "")
        return coalesce(_choose_by_hash(alphabet, char, index), char)

    value = array_join(transform(split(mask, ""), fill_placeholder), "")
    parts = sampled.select(col("template")[0], prefix, value, suffix)
    return parts.toDF("kind", "lead", "value", "tail").selectExpr(
        "lead || value || tail AS text",
        "filter(array(struct(kind, length(lead) AS start, length(lead || value) AS end)),"
        " span -> span.kind IS NOT NULL) AS spans",
    )
