"""Replace personal identifiers, dates, email addresses and credentials with keyed, format-preserving pseudonyms.

Each value is encoded as an array of mixed-radix digits and permuted with a Feistel network. The permutation depends
only on the key and the PII kind, so equal values get the same pseudonym across documents, distinct values never
collide, and anyone with the key can reverse it. No mapping table or shuffle is needed.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.llm.frames import pack_columns, unpack_columns
from funnelmill.scaling.frames import with_column_evaluated_once

# Maps an array of digits and an array of their radices to new digits with the same radices.
Permutation = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 10

# Each symbol is replaced with one from the same alphabet, preserving case.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_HEX_ALPHABETS = (string.digits, "abcdef")
_SYMBOL_PATTERN = f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS[1:]).upper()}]"

# The years 1900 to 2099 contain 73,049 = 17 x 4,297 days, which map one-to-one onto two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Every format matches over a quarter of all dates, so the probability of no match in this many steps is below 1e-16.
_MAX_CYCLE_WALK_STEPS = 128

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_NAME_PATTERNS = {
    "MMMM": "|".join(_MONTHS),
    "MMM": "|".join(name for name in _SHORT_MONTHS if name not in _MONTHS),
}
_DAY_PATTERNS = {"d": r"[1-9]\d?", "dd": r"0\d"}
_NON_MONTH_NUMBER_PATTERN = r"(?:1[3-9]|[23]\d)"
# Dates are parsed with the first matching format. Slash- and dash-separated dates are treated as day-first only
# when the first field cannot be a month.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"(?<!\d\.)(?:\d\.\d\d?|\d\d\.\d)\.\d{4}(?!\.\d)",
    "dd-MM-yyyy": rf"{_NON_MONTH_NUMBER_PATTERN}-\d\d-\d{{4}}",
    "MM-dd-yyyy": r"\d\d-\d\d-\d{4}",
    "dd/MM/yyyy": rf"{_NON_MONTH_NUMBER_PATTERN}/\d\d/\d{{4}}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "d/M/yyyy": rf"{_NON_MONTH_NUMBER_PATTERN}/\d/\d{{4}}",
    "M/d/yyyy": r"(?:\d/\d\d?|\d\d/\d)/\d{4}",
    **{
        template.format(day, month, "yyyy"): template.format(
            _DAY_PATTERNS[day], f"(?:{_MONTH_NAME_PATTERNS[month]})", r"\d{4}"
        )
        for template, day, month in product(
            ("{0} {1} {2}", "{1} {0}, {2}"), _DAY_PATTERNS, _MONTH_NAME_PATTERNS
        )
    },
}

# A credential either mixes letters and digits and is assigned to a name such as "password", or has a provider prefix.
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
# A value that precedes an "@" and is short enough to be an email local part is left to the email pattern.
_SECRET_VALUE_PATTERN = r"(?=[\w+/-]*\d)(?=[\w+/-]*[A-Za-z])(?:[\w+/-]{65,}+|[\w+/-]{8,}+(?![\w.%+-]{0,64}@))"
_PREFIXED_KEY_PATTERN = r"(?:AKIA|ASIA)[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36}"
_MARK_LENGTH, _SHORTEST_MARKED_KEY = 4, 20


def _apply_feistel(secret: str, undo: bool, digits: Column, radices: Column) -> Column:
    """Apply Feistel rounds, alternately shifting the even- and odd-indexed digits by a keyed hash of the other half."""

    def run_rounds(bound_radices: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def shift_digit(round_hash: Column, digit: Column, i: Column) -> Column:
                shift = when(
                    i % 2 == round_number % 2,
                    pmod(xxhash64(round_hash, i), bound_radices[i]),
                ).otherwise(0)
                return pmod(
                    digit - shift if undo else digit + shift, bound_radices[i]
                ).cast("int")

            other_half = F.filter(state, lambda _, i: i % 2 != round_number % 2)
            message = concat(array(round_number), bound_radices, other_half).cast(
                "array<string>"
            )
            keyed_hash = sha2(concat_ws(",", lit(secret), message), 256)
            return evaluate_once(
                keyed_hash,
                lambda round_hash: transform(state, partial(shift_digit, round_hash)),
            )

        round_numbers = sequence(lit(1), lit(_FEISTEL_ROUNDS))
        return aggregate(
            reverse(round_numbers) if undo else round_numbers,
            digits.cast("array<int>"),
            apply_round,
        )

    return evaluate_once(radices, run_rounds)


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _extract_symbols(value: Column) -> Column:
    return regexp_extract_all(value, lit(_SYMBOL_PATTERN), 0)


def _permute_symbols(
    value: Column, permute: Permutation, alphabets: Sequence[str] = _ALPHABETS
) -> Column:
    """Replace the value's digits and letters. Separators and case are preserved and do not affect the permutation."""

    def get_alphabet(symbol: Column) -> Column:
        return F.filter(
            lit(list(alphabets)), lambda alphabet: alphabet.contains(lower(symbol))
        )[0]

    def decode_digit(original_symbol: Column, digit: Column) -> Column:
        new_symbol = substr(get_alphabet(original_symbol), digit + 1, lit(1))
        return when(original_symbol == lower(original_symbol), new_symbol).otherwise(
            upper(new_symbol)
        )

    def replace_symbols(symbols: Column) -> Column:
        digits = transform(
            symbols, lambda symbol: position(lower(symbol), get_alphabet(symbol)) - 1
        )
        radices = transform(symbols, lambda symbol: length(get_alphabet(symbol)))
        return zip_with(symbols, permute(digits, radices), decode_digit)

    return _interleave(
        split(value, _SYMBOL_PATTERN),
        evaluate_once(_extract_symbols(value), replace_symbols),
    )


def _permute_email(value: Column, permute: Permutation) -> Column:
    local_part, domain = (substring_index(value, "@", side) for side in (1, -1))
    return concat_ws("@", _permute_symbols(local_part, permute), domain)


def _luhn_remainder(number: Column) -> Column:
    def compute_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    terms = transform(
        reverse(_extract_symbols(number)).cast("array<int>"), compute_term
    )
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10


def _permute_card_number(value: Column, permute: Permutation) -> Column:
    """Permute a card number, choosing the check digit to preserve its Luhn remainder and hence its validity."""
    remainder = _luhn_remainder(value)

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            remainder - _luhn_remainder(concat(payload, lit("0"))), lit(10)
        )
        return concat(payload, check_digit.cast("string"))

    payload = _permute_symbols(left(value, length(value) - 1), permute)
    return when(
        (remainder == 0) | (size(_extract_symbols(value)) == 16),
        evaluate_once(payload, append_check_digit),
    )


def _mod_97(*parts: Column) -> Column:
    numbers = transform(
        _extract_symbols(concat(*parts)),
        lambda symbol: conv(symbol, 36, 10).cast("int"),
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _permute_iban(value: Column, permute: Permutation) -> Column:
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        return format_string(
            "%s%02d%s", country, 98 - _mod_97(bban, country, lit("00")), bban
        )

    return when(
        build_iban(account) == value,
        evaluate_once(_permute_symbols(account, permute), build_iban),
    )


def _permute_phone_number(value: Column, permute: Permutation) -> Column:
    dialling_code = regexp_extract(value, r"^\+(?:[17]|\d\d)", 0)
    number = _permute_symbols(substr(value, length(dialling_code) + 1), permute)
    return when(
        size(_extract_symbols(value)).between(8, 15), concat(dialling_code, number)
    )


def _permute_ipv4_address(value: Column, permute: Permutation) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    return when(
        array_max(octets) < 256,
        array_join(permute(octets, lit([256] * 4)).cast("array<string>"), "."),
    )


def _permute_hex_address(value: Column, permute: Permutation) -> Column:
    """Permute an IPv6 or MAC address, preserving the first group because it identifies the address type."""
    prefix = substring_index(value, ":", 1)
    suffix = _permute_symbols(
        substr(value, length(prefix) + 1), permute, _HEX_ALPHABETS
    )
    return when(
        value.rlike(r"\d") & (regexp_count(value, lit(":")) < 8), concat(prefix, suffix)
    )


def _permute_ssn(value: Column, permute: Permutation) -> Column:
    """Permute an SSN within the valid range: no part is zero, and the area is at most 899 and never 666."""

    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, evaluate_once(permute(digits, lit([898, 99, 9999])), format_ssn)
    )


def _parse_date(value: Column, date_format: Column) -> Column:
    """Parse a date in the given format, returning null if it is invalid."""
    fields = regexp_extract_all(date_format, lit(r"(\w)\w*"), 1)
    parts = map_from_arrays(fields, regexp_extract_all(value, lit(r"\w+"), 0))

    def build_date(date_parts: Column) -> Column:
        month_from_name = array_position(
            lit(_SHORT_MONTHS), substring(date_parts["M"], 1, 3)
        )
        month = when(month_from_name > 0, month_from_name.cast("string")).otherwise(
            date_parts["M"]
        )
        return concat_ws("-", date_parts["y"], month, date_parts["d"]).try_cast("date")

    return evaluate_once(parts, build_date)


def _permute_date(value: Column, permute: Permutation) -> Column:
    """Permute a date repeatedly until it matches the original format (cycle walking), so the result is reversible."""
    first_day, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def permute_in_format(format_spec: Column) -> Column:
        date_format = format_spec[0]
        pattern = format_spec[1]

        def format_date(day_offset: Column) -> Column:
            return call_function(
                "date_format", date_add(first_day, day_offset), date_format
            )

        def build_state(day_offset: Column, matches_format: Column) -> Column:
            return struct(day_offset.alias("day"), matches_format.alias("fits"))

        def digits_to_state(digits: Column) -> Column:
            day_offset = digits[0] * low_radix + digits[1]
            return build_state(
                day_offset, regexp_like(format_date(day_offset), pattern)
            )

        def advance_state(state: Column, _: Column) -> Column:
            digits = permute(
                array(floor(state["day"] / low_radix), state["day"] % low_radix),
                lit([high_radix, low_radix]),
            )
            return when(state["fits"], state).otherwise(
                evaluate_once(digits, digits_to_state)
            )

        def cycle_walk(day_offset: Column) -> Column:
            final_state = aggregate(
                sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
                build_state(day_offset, lit(False)),
                advance_state,
            )
            return when(
                day_offset.between(0, high_radix * low_radix - 1)
                & (format_date(day_offset) == value),
                format_date(final_state["day"]),
            )

        return evaluate_once(
            datediff(_parse_date(value, date_format), first_day), cycle_walk
        )

    anchored_patterns = {
        date_format: f"^(?:{pattern})$"
        for date_format, pattern in _DATE_FORMATS.items()
    }
    format_specs = (
        when(value.rlike(pattern), lit([date_format, pattern]))
        for date_format, pattern in anchored_patterns.items()
    )
    return evaluate_once(coalesce(*format_specs), permute_in_format)


def _permute_credential(match: Column, permute: Permutation) -> Column:
    """Permute a credential, preserving its name and the start of any key long enough to have a provider prefix."""
    name_length = length(regexp_extract(match, f"^{_SECRET_ASSIGNMENT_PATTERN}", 0))
    prefix_length = name_length + when(
        length(match) - name_length >= _SHORTEST_MARKED_KEY, _MARK_LENGTH
    ).otherwise(0)
    return concat(
        left(match, prefix_length),
        _permute_symbols(substr(match, prefix_length + 1), permute),
    )


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. ``rewrite`` returns a match's pseudonym, or null if the match is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
# Compressed addresses must be in a global or local range, to avoid matching slices such as 1000::2.
_IPV6_PATTERN = rf"{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{7}}|[23fF]\p{{XDigit}}{{3}}(?::{_HEXTET_PATTERN}){{0,5}}:(?::{_HEXTET_PATTERN}){{1,6}}"
# Account groups after the first must contain a digit, so an uppercase word is not mistaken for a group.
_GROUPED_ACCOUNT_PATTERN = (
    r" [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){2,6}(?: (?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?"
)
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
)
_SPACED_PHONE_PATTERN = r"(?<!\d )\d{3} \d{3} \d{4}(?! \d)"
PII_FORMATS = (
    PiiFormat(
        "mail",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _permute_email,
    ),
    PiiFormat(
        "credential",
        f"{_SECRET_ASSIGNMENT_PATTERN}{_SECRET_VALUE_PATTERN}|{_PREFIXED_KEY_PATTERN}",
        _permute_credential,
    ),
    PiiFormat(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|{_GROUPED_ACCOUNT_PATTERN})",
        _permute_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _permute_card_number,
    ),
    PiiFormat(
        "phone",
        rf"{_NORTH_AMERICAN_PHONE_PATTERN}|{_SPACED_PHONE_PATTERN}|\+\d{{1,15}}(?:[ -]\d{{2,8}}){{0,4}}",
        _permute_phone_number,
    ),
    PiiFormat(
        "ip",
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
        _permute_ipv4_address,
    ),
    PiiFormat("ip", rf"(?:{_IPV6_PATTERN})(?!:\w)", _permute_hex_address),
    PiiFormat(
        "mac",
        r"(?<!\b\p{XDigit}{2}:)\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\w)",
        _permute_hex_address,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    PiiFormat("date", "|".join(_DATE_FORMATS.values()), _permute_date),
)
# A match cannot be part of a longer word or number, but it may be followed by a time of day.
_PII_PATTERN = (
    r"(?<![\p{L}\p{N}])(?:"
    + "|".join(pii_format.pattern for pii_format in PII_FORMATS)
    + r")(?:(?![\p{L}\p{N}])|(?=T\d\d:))"
)


def _rewrite_pii(docs: DataFrame, key: str, undo: bool) -> DataFrame:
    if not key:
        raise ValueError("a key is required")

    def build_replacement(value: Column) -> Column:
        def add_format_branch(fallback: Column, pii_format: PiiFormat) -> Column:
            secret = hashlib.sha256(f"{pii_format.kind}:{key}".encode()).hexdigest()
            new_value = pii_format.rewrite(value, partial(_apply_feistel, secret, undo))
            replacement = struct(
                lit(pii_format.kind).alias("kind"),
                value.alias("old"),
                new_value.alias("new"),
            )
            return when(
                value.rlike(f"^(?:{pii_format.pattern})$"), replacement
            ).otherwise(fallback)

        return reduce(add_format_branch, reversed(PII_FORMATS), lit(None))

    text, matches = col("row.text"), col("found")
    candidate_text = when(
        text.rlike(rf"[\d@]|{_PREFIXED_KEY_PATTERN}"), text
    ).otherwise("")
    values = regexp_extract_all(candidate_text, lit(_PII_PATTERN), 0)
    docs_with_matches = with_column_evaluated_once(
        pack_columns(docs), "found", transform(values, build_replacement)
    )
    replacements = transform(
        matches, lambda match: coalesce(match["new"], match["old"])
    )
    output_columns = {
        "text": when(
            size(matches) > 0, _interleave(split(text, _PII_PATTERN), replacements)
        ).otherwise(text),
        "replaced_kinds": F.filter(matches, lambda match: match["new"].isNotNull())[
            "kind"
        ],
    }
    return docs_with_matches.withColumns(output_columns).withColumn(
        "row", col("row").withField("text", col("text"))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kind of each replaced value in ``replaced_kinds``.

    Covers card numbers that pass the Luhn check or have 16 digits (a mistyped number can still identify its owner),
    IBANs with valid check digits, phone numbers, IP and MAC addresses, US social security numbers, valid dates from
    1900 to 2099, email local parts, passwords and access keys. Matches that fail validation and all other text are
    left unchanged. Rows are processed independently; null text stays null and has no replaced kinds.

    A credential in an assignment must be eight or more ASCII letters, digits or ``_+/-``, including at least one letter
    and one digit. It is permuted as a whole, regardless of length. Keys with a provider prefix do not need a digit.

    A date gets the same pseudonym in all formats that match every date. Formats that match only some dates, such as
    5.3.1984, may produce a different pseudonym, as may two representations of the same IPv6 address.

    Secrets derived from ``key`` appear in the query plan, so treat event logs as being as sensitive as the key.
    """
    return unpack_columns(_rewrite_pii(docs, key, undo=False), "replaced_kinds")


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Restore the original values in texts that were pseudonymized with ``key``."""
    return unpack_columns(_rewrite_pii(docs, key, undo=True))
