"""Replace PII with keyed, format-preserving pseudonyms using only Spark SQL functions.

Each match is first validated with a checksum, range or date check. Its variable symbols are then
encrypted with a Feistel network over exactly the values the format allows, and any checksum is
recomputed. As a result, pseudonyms are themselves valid, equal values map to equal pseudonyms
regardless of punctuation, distinct values never collide, and no mapping table is shuffled or
stored. The permutation can be reversed with the key.

Pseudonyms are linkable across documents by design, so the output is not anonymized. The key
appears in the query plan; set ``spark.sql.redaction.string.regex`` to redact it from Spark's logs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    expr,
    floor,
    format_string,
    isnotnull,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from twinsift.llm.expressions import let, matches, replace_matches

Permutation = Callable[[Column, Column], Column]

CIPHER_ROUNDS = 10
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Encode the 73,049 days in this range as a two-digit mixed-radix number.
DAY_RADICES = (17, 4297)
MONTHS = (
    "January February March April May June July August September October November December"
).split()
DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MM": r"\d\d",
    "MMMM": "|".join(MONTHS),
    "dd": r"\d\d",
    "d": r"\d\d?",
}
# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Areas 001-899 excluding 666, groups 01-99 and serials 0001-9999.
SSN_RADICES = (898, 99, 9999)
UNASSIGNED_SSN_AREA = 666
# International calling codes. The leading digits determine the length (one to three digits).
CALLING_CODE_PATTERN = r"\+[17]|\+(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[58]|9[679]|\d)\d"
# A match must not be part of a longer word, but a date may be followed by an ISO 8601 time.
BEFORE = r"(?<![A-Za-z0-9])"
AFTER = r"(?!(?!T\d)[A-Za-z0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """A PII identifier format. Formats with the same ``name`` share a permutation.

    A match connected to more digits by one of ``joiners`` is skipped as part of a longer number.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]
    is_valid: Callable[[Column], Column] = isnotnull
    joiners: str = ".-"


def feistel(symbols: Column, radices: Column, key: str, undo: bool = False) -> Column:
    """Apply a keyed permutation to ``symbols``, keeping each element below its radix.

    The even and odd positions form the two Feistel halves. Each round shifts one half by amounts
    derived from a SHA-256 hash of the key and the other half.
    """

    def apply_round(state: Column, round_num: Column, bases: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
        hash_inputs = (
            part.cast("string") for part in (lit(key), round_num, bases, fixed_half)
        )

        def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
            shift = pmod(xxhash64(digest, index), bases[index])
            shifted = pmod(symbol - shift if undo else symbol + shift, bases[index])
            return when(index % 2 == round_num % 2, shifted).otherwise(symbol)

        return let(
            sha2(concat_ws("|", *hash_inputs), 256),
            lambda digest: transform(
                state, lambda symbol, index: shift_symbol(digest, symbol, index)
            ),
        )

    rounds = expr(
        f"sequence({CIPHER_ROUNDS}, 1)" if undo else f"sequence(1, {CIPHER_ROUNDS})"
    )
    initial_state = symbols.cast("array<bigint>")
    return let(
        radices,
        lambda bases: aggregate(
            rounds,
            initial_state,
            lambda state, round_num: apply_round(state, round_num, bases),
        ),
    )


def _extract_digits(value: Column) -> Column:
    return matches(value, r"\d").cast("array<bigint>")


def _extract_numbers(value: Column) -> Column:
    return matches(value, r"\d+").cast("array<bigint>")


def _permute_digits(value: Column, permute: Permutation) -> Column:
    digits = _extract_digits(value)
    return replace_matches(
        value, r"\d", permute(digits, array_repeat(lit(10), size(digits)))
    )


def _split_prefix(value: Column, pattern: str) -> tuple[Column, Column]:
    """Split ``value`` into the prefix matching ``pattern`` and the remainder."""
    return regexp_extract(value, f"^(?:{pattern})", 0), regexp_replace(
        value, f"^(?:{pattern})", ""
    )


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    weighted_digits = transform(reverse(_extract_digits(value)), weight_digit)
    return aggregate(weighted_digits, expr("0L"), lambda acc, digit: (acc + digit) % 10)


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return concat_ws(
            "", payload, pmod(-_luhn_remainder(concat(payload, lit("0"))), 10)
        )

    return let(
        _permute_digits(left(value, F.length(value) - 1), permute), append_check_digit
    )


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Known countries match their fixed length regardless of what follows;
    other countries fall back to a greedy, variable-length pattern."""
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"
    return rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _iban_remainder(value: Column) -> Column:
    def update_remainder(acc: Column, symbol: Column) -> Column:
        return concat_ws("", acc, conv(symbol, 36, 10)).cast("int") % 97

    prefix, account = _split_prefix(value, ".{4}")
    return aggregate(matches(concat(account, prefix), r"\w"), lit(0), update_remainder)


def _is_valid_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & substring(value, 3, 2).between("02", "98")


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    country = substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return format_string("%s%02d%s", country, check_digits, account)

    return let(_permute_digits(_split_prefix(value, ".{4}")[1], permute), build_iban)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike(f"^(?:000|{UNASSIGNED_SSN_AREA}|9)|-00-|0000$")


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + when(ranks[0] + 1 < UNASSIGNED_SSN_AREA, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def to_rank(number: Column, index: Column) -> Column:
        return number - when(
            (index == 0) & (number > UNASSIGNED_SSN_AREA), 2
        ).otherwise(1)

    ranks = transform(_extract_numbers(value), to_rank)
    return let(permute(ranks, lit(list(SSN_RADICES))), format_ssn)


def _is_valid_ipv4(value: Column) -> Column:
    return (array_max(_extract_numbers(value)) < 256) & ~value.rlike(r"\b0\d")


def _pseudonymize_ipv4(value: Column, permute: Permutation) -> Column:
    return replace_matches(
        value, r"\d+", permute(_extract_numbers(value), lit([256] * 4))
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    calling_code, national_number = _split_prefix(
        value, f"{CALLING_CODE_PATTERN}|1[.-]"
    )
    return concat(calling_code, _permute_digits(national_number, permute))


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    def get_ascii_offset(char: Column) -> Column:
        return (
            when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))
        )

    local_part, domain = _split_prefix(value, "[^@]+")
    chars = matches(local_part, "[A-Za-z0-9]")
    symbols = permute(
        transform(chars, lambda char: F.ascii(char) - get_ascii_offset(char)),
        transform(chars, lambda char: when(char >= "A", 26).otherwise(10)),
    )
    replacements = zip_with(
        chars, symbols, lambda char, symbol: F.char(get_ascii_offset(char) + symbol)
    )
    return concat(replace_matches(local_part, "[A-Za-z0-9]", replacements), domain)


def _pseudonymize_secret(value: Column, permute: Permutation) -> Column:
    prefix, secret = _split_prefix(value, ".*[^0-9a-fA-F]")
    symbols = transform(matches(secret, "."), lambda digit: conv(digit, 16, 10))
    permuted = permute(symbols, array_repeat(lit(16), F.length(secret)))
    case_matched_hex = let(
        array_join(transform(permuted, lambda symbol: F.hex(symbol)), ""),
        lambda upper_hex: when(secret.rlike("[A-F]"), upper_hex).otherwise(
            lower(upper_hex)
        ),
    )
    return concat(prefix, case_matched_hex)


def make_date_format(date_format: str) -> PiiFormat:
    """Build a date ``PiiFormat`` from ``DATE_FIELDS``, e.g. ``dd/MM/yyyy`` or ``MMMM d, yyyy``.

    The ``d`` field is parsed with or without a leading zero and formatted without one.
    """
    tokens = re.findall("y+|M+|d+|.", date_format)
    pattern = "".join(
        f"({DATE_FIELDS[token]})" if token.isalpha() else f"[{token}]"
        for token in tokens
    )
    field_order = [token[0] for token in tokens if token.isalpha()]
    radix = DAY_RADICES[1]

    def parse_date(value: Column) -> Column:
        year, month, day = (
            regexp_extract(value, pattern, field_order.index(field) + 1)
            for field in "yMd"
        )
        month = array_position(lit(MONTHS), month) if "MMMM" in tokens else month
        return concat_ws("-", year, month, day).try_cast("date")

    def format_token(date_col: Column, token: str) -> Column:
        if not token.isalpha():
            return lit(token)
        if token == "MMMM":
            return element_at(lit(MONTHS), F.month(date_col))
        extract_field = {"y": F.year, "M": F.month, "d": F.day}[token[0]]
        return format_string(f"%0{len(token)}d", extract_field(date_col))

    def pseudonymize_date(value: Column, permute: Permutation) -> Column:
        day_offset = datediff(parse_date(value), lit(FIRST_DAY))
        digits = permute(
            array(floor(day_offset / radix), day_offset % radix), lit(list(DAY_RADICES))
        )
        permuted_offset = let(digits, lambda pair: pair[0] * radix + pair[1]).cast(
            "int"
        )
        return let(
            date_add(lit(FIRST_DAY), permuted_offset),
            lambda date_col: concat(
                *(format_token(date_col, token) for token in tokens)
            ),
        )

    def is_valid(value: Column) -> Column:
        return parse_date(value).between(FIRST_DAY, LAST_DAY)

    return PiiFormat(
        "date",
        pattern,
        pseudonymize_date,
        is_valid,
        ".-" if "-" in date_format else ".",
    )


FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+\p{L}-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        r"""(?i:token|secret|key|password)["']? ?[:=] ?["']?"""
        r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})",
        _pseudonymize_secret,
    ),
    PiiFormat("iban", _build_iban_pattern(), _pseudonymize_iban, _is_valid_iban),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
        lambda value: _luhn_remainder(value) == 0,
    ),
    PiiFormat("social security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn, _is_valid_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat("phone", r"\+[1-9](?:[ -]?\d){7,14}", _pseudonymize_phone),
    make_date_format("yyyy-MM-dd"),
    make_date_format("yyyy/MM/dd"),
    make_date_format("dd.MM.yyyy"),
    make_date_format("MM/dd/yyyy"),
    make_date_format("d MMMM yyyy"),
    make_date_format("MMMM d, yyyy"),
    PiiFormat(
        "ip address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _pseudonymize_ipv4,
        _is_valid_ipv4,
        joiners=".",
    ),
)


def _build_combined_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build a regex matching a complete value in any of ``formats``, tried in order."""
    alternatives = []
    for joiners, group in groupby(formats, lambda fmt: fmt.joiners):
        patterns = "|".join(fmt.pattern for fmt in group)
        alternatives.append(
            rf"(?<!\d[{joiners}](?=\d))(?:{patterns})(?!(?<=\d)[{joiners}]\d)"
        )
    return f"{BEFORE}(?:{'|'.join(alternatives)}){AFTER}"


def pseudonymize_column(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS, undo: bool = False
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replacement count, ``n_pseudonyms``.

    Null text stays null, with a count of 0. Set ``undo`` to restore the original values.
    Only texts containing a digit or ``@`` are searched, so every format must include one.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    pattern = _build_combined_pattern(formats)

    def pseudonymize_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            permute = partial(feistel, key=f"{key}|{fmt.name}", undo=undo)
            pseudonym_if_valid = when(
                fmt.is_valid(value), fmt.pseudonym(value, permute)
            )
            return when(value.rlike(f"^(?:{fmt.pattern})$"), pseudonym_if_valid)

        return struct(
            value.alias("old"), coalesce(*map(try_format, formats)).alias("new")
        )

    def build_result(output_text: Column, count: Column) -> Column:
        return struct(
            output_text.alias("text"), count.cast("bigint").alias("n_pseudonyms")
        )

    def apply_replacements(pairs: Column) -> Column:
        replacements = transform(pairs, lambda pair: coalesce(pair["new"], pair["old"]))
        return build_result(
            replace_matches(text, pattern, replacements),
            size(array_compact(pairs["new"])),
        )

    pseudonymized = let(
        transform(matches(text, pattern), pseudonymize_match), apply_replacements
    )
    return when(text.rlike("[0-9@]"), pseudonymized).otherwise(
        build_result(text, lit(0))
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymize the ``text`` column without a shuffle, preserving all rows and other columns."""
    return docs.withColumn(
        "text", pseudonymize_column(col("text"), key, formats)["text"]
    )
