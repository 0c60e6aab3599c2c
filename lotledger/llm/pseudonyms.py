"""Format-preserving pseudonymization of personal data in pure Spark SQL.

Each value that passes its format's validation is encoded as a list of numbers, each with its own range. A
Feistel network keyed by a secret permutes the list within those ranges, and the result is rendered in the
original layout with recomputed check digits. The mapping is therefore deterministic across documents and
runs, collision-free, and reversible by anyone who holds the secret.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10
# Country codes by IBAN length, from the ISO 13616 registry.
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

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# Maximum match length for all formats except the first two (secret assignments and emails).
_MAX_NUMBER_LENGTH = 64
_MATCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class PiiFormat:
    """One format of a PII type. All attributes except ``kind`` and ``pattern`` are SQL over the match ``found``.

    ``fields`` is an array of (number, low, radix): a number and its allowed range. ``written`` renders the
    pseudonym from the permuted values in ``numbers``. Formats of the same kind share a pseudonym mapping.
    """

    kind: str
    pattern: str
    fields: str
    written: str
    valid: str = "true"


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _field_sql(number: str, low: str | int, radix: str | int) -> str:
    return f"struct(int({number}) AS number, int({low}) AS low, int({radix}) AS radix)"


def _literal_sql(values: list, data_type: str) -> str:
    return f"from_json('{json.dumps(values, separators=(',', ':'))}', '{data_type}')"


def get_script_alphabets() -> list[list[int]]:
    """Return [first code point, length] for each run of same-case letters or digits from U+0080 to U+FFFF.

    Adjacent short runs, such as alternating cases, are merged. The Unicode version is pinned to keep pseudonyms stable.
    """
    runs, can_merge = [], False
    for category, members in groupby(
        range(0x80, 0x10000), lambda code_point: ucd_3_2_0.category(chr(code_point))
    ):
        code_points = list(members)
        is_alphanumeric = category[0] == "L" or category == "Nd"
        if is_alphanumeric and can_merge and len(code_points) < 6:
            runs[-1][1] += len(code_points)
        elif is_alphanumeric:
            runs.append([code_points[0], len(code_points)])
        can_merge = is_alphanumeric and len(code_points) < 6
    return runs


def _encode_characters_sql(
    text: str, alphabets: tuple[str, ...] = ("09", "az", "AZ"), any_script: bool = False
) -> str:
    """Build SQL that encodes each character as a field ranging over its alphabet.

    Alphabets are defined by their first and last characters, or by script. Characters outside them are preserved.
    """
    when_clauses = [
        f"WHEN letter >= '{first}' AND letter <= '{last}' THEN "
        + _field_sql("ascii(letter)", ord(first), ord(last) - ord(first) + 1)
        for first, last in alphabets
    ]
    fixed_field = _field_sql("0", 0, 1)
    if any_script:
        in_range = "run -> ascii(letter) >= run[0] AND ascii(letter) < run[0] + run[1]"
        alphabet = f"get(filter({_literal_sql(get_script_alphabets(), 'array<array<int>>')}, {in_range}), 0)"
        field = f"IF(own IS NULL, {fixed_field}, {_field_sql('ascii(letter)', 'own[0]', 'own[1]')})"
        when_clauses.append(
            f"WHEN ascii(letter) > 127 THEN {_let_sql('own', alphabet, field)}"
        )
    return f"transform(split({text}, ''), letter -> CASE {' '.join(when_clauses)} ELSE {fixed_field} END)"


def _decode_characters_sql(text: str) -> str:
    """Build SQL that decodes the permuted fields of :func:`_encode_characters_sql` back into text."""
    character = (
        "IF(code = 0, letter, decode(unhex(lpad(hex(code), 4, '0')), 'UTF-16BE'))"
    )
    return f"array_join(zip_with(split({text}, ''), numbers, (letter, code) -> {character}), '')"


def _restore_separators_sql(compact: str) -> str:
    """Build SQL that reinserts the original match's separators into an alphanumeric string."""
    offset = "length(regexp_replace(left(found, at), '[^0-9A-Z]', ''))"
    character = f"IF(sign RLIKE '[0-9A-Z]', substr(compact, {offset} + 1, 1), sign)"
    return _let_sql(
        "compact",
        compact,
        f"array_join(transform(split(found, ''), (sign, at) -> {character}), '')",
    )


def _luhn_checksum_sql(digits: str) -> str:
    terms = "(digit, at) -> IF(at % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) DIV 5)"
    return f"aggregate(transform(split(reverse({digits}), ''), {terms}), 0L, (total, term) -> total + term) % 10"


def _modulo_97_sql(text: str) -> str:
    step = "(rest, letter) -> (rest * IF(letter <= '9', 10, 100) + int(conv(letter, 36, 10))) % 97"
    return f"aggregate(split({text}, ''), 0, {step})"


_STRIP_SEPARATORS_SQL = "regexp_replace(found, '[^0-9A-Z]', '')"


def _card_format() -> PiiFormat:
    """Build the payment card format, preserving the first digit, which identifies the network.

    In a run of five digit groups, a leading year is not treated as the start of a card number.
    """
    inner_digits = (
        f"substr({_STRIP_SEPARATORS_SQL}, 2, length({_STRIP_SEPARATORS_SQL}) - 2)"
    )
    with_check_digit = f"payload || ((10 - {_luhn_checksum_sql('payload || 0')}) % 10)"
    return PiiFormat(
        "card",
        r"\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4}(?!\d))\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _encode_characters_sql(inner_digits),
        _restore_separators_sql(
            _let_sql(
                "payload",
                f"left(found, 1) || {_decode_characters_sql(inner_digits)}",
                with_check_digit,
            )
        ),
        valid=f"{_luhn_checksum_sql(_STRIP_SEPARATORS_SQL)} = 0",
    )


def _registered_iban_pattern() -> str:
    """Build a regex that matches each country's exact IBAN length, so trailing text is not consumed."""
    lengths = IBAN_COUNTRIES.items()
    return "|".join(
        rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, codes in lengths
    )


def _iban_format(pattern: str) -> PiiFormat:
    account = f"substr({_STRIP_SEPARATORS_SQL}, 5)"
    check_digits = f"98 - {_modulo_97_sql('account || left(found, 2) || 0 || 0')}"
    return PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}(?!0[01]|99)\d\d)(?:{pattern})",
        _encode_characters_sql(account),
        _restore_separators_sql(
            _let_sql(
                "account",
                _decode_characters_sql(account),
                f"left(found, 2) || lpad({check_digits}, 2, '0') || account",
            )
        ),
        valid=f"{_modulo_97_sql(f'{account} || left(found, 4)')} = 1",
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format. Valid areas are 1 to 899 except 666, so 899 maps to 666 during permutation."""
    area = "int(left(found, 3))"
    group = "substr(found, 5, 2)"
    serial = "right(found, 4)"
    fields = [
        _field_sql(f"IF({area} = 899, 666, {area})", 1, 898),
        _field_sql(group, 1, 99),
        _field_sql(serial, 1, 9999),
    ]
    return PiiFormat(
        "ssn",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        f"array({', '.join(fields)})",
        "format_string('%03d-%02d-%04d', IF(numbers[0] = 666, 899, numbers[0]), numbers[1], numbers[2])",
    )


def _north_american_phone_format() -> PiiFormat:
    """Build the North American phone format. A leading 2-9 in the area code or exchange stays in that range."""
    number = f"right({_STRIP_SEPARATORS_SQL}, 10)"
    is_leading_digit = "at IN (0, 3)"
    field = _field_sql(
        "ascii(digit)",
        f"IF({is_leading_digit} AND digit > '1', 50, 48)",
        f"IF({is_leading_digit}, IF(digit > '1', 8, 2), 10)",
    )
    return PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-]|[2-9]\d\d (?=[2-9]))\d{3}[ .-]\d{4}"
        r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
        f"transform(split({number}, ''), (digit, at) -> {field})",
        _restore_separators_sql(
            f"left({_STRIP_SEPARATORS_SQL}, length({_STRIP_SEPARATORS_SQL}) - 10) || {_decode_characters_sql(number)}"
        ),
    )


def _international_phone_format() -> PiiFormat:
    """Build the international phone format, preserving the first two digits (the country code or its prefix)."""
    number = f"substr({_STRIP_SEPARATORS_SQL}, 3)"
    return PiiFormat(
        "phone",
        r"\+[2-9](?:(?:[ .-]|\) ?| ?\()?\d){7,14}",
        _encode_characters_sql(number),
        _restore_separators_sql(
            f"left({_STRIP_SEPARATORS_SQL}, 2) || {_decode_characters_sql(number)}"
        ),
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format, preserving each octet's digit count and any leading zero."""
    octets = "split(found, '[.]')"
    is_zero_padded = "part LIKE '0_%'"
    low = f"IF({is_zero_padded}, 0, array(0, 10, 100)[length(part) - 1])"
    radix = (
        f"IF({is_zero_padded}, array(1, 10, 100), array(10, 90, 156))[length(part) - 1]"
    )
    return PiiFormat(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        f"transform({octets}, part -> {_field_sql('part', low, radix)})",
        f"array_join(zip_with({octets}, numbers, (part, number) -> lpad(number, length(part), '0')), '.')",
        valid=f"forall({octets}, part -> int(part) <= 255)",
    )


def _date_format(order: str, separators: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099 with components in the given ``order``, such as "ymd".

    Month and day keep their digit counts, and a day of 12 or less stays so, which makes the pseudonym fit every
    layout and parse in the same order. A leap day maps to another leap year.
    """
    part_patterns = [r"\d{4}" if initial == "y" else r"\d\d?" for initial in order]
    layouts = [f"[{separator}]".join(part_patterns) for separator in separators]
    pattern = "|".join(
        rf"(?<!\d\.){layout}(?!\.\d)" if "[.]" in layout else layout
        for layout in layouts
    )

    parts = "regexp_extract_all(found, '[0-9]+', 0)"
    year, month, day = (f"int({parts}[{order.index(initial)}])" for initial in "ymd")
    is_leap_day = f"{month} = 2 AND {day} = 29"
    group_index = (
        f"IF({is_leap_day}, 6, 3 * int({month} > 9) + int({day} > 9) + int({day} > 12))"
    )
    day_group = f"{_literal_sql(_interchangeable_day_groups(), 'array<array<int>>')}[{group_index}]"
    fields = [
        f"IF({is_leap_day}, {_field_sql(f'{year} DIV 4', 1904 // 4, 49)}, {_field_sql(year, 1900, 200)})",
        _let_sql(
            "days",
            day_group,
            _field_sql(f"array_position(days, 100 * {month} + {day})", 1, "size(days)"),
        ),
    ]
    permuted = {
        "y": f"IF({is_leap_day}, 4, 1) * numbers[0]",
        "m": "moved DIV 100",
        "d": "moved % 100",
    }
    zero_pad = "(part, number) -> coalesce(lpad(number, length(part), '0'), part)"
    digits = f"zip_with({parts}, array({', '.join(permuted[initial] for initial in order)}), {zero_pad})"
    formatted = f"array_join(zip_with(split(found, '[0-9]+'), {digits}, (gap, part) -> gap || part), '')"
    return PiiFormat(
        "date",
        rf"(?:{pattern})(?:T\d\d)?",
        f"array({', '.join(fields)})",
        _let_sql("moved", f"element_at({day_group}, numbers[1])", formatted),
        valid=f"{year} DIV 100 IN (19, 20) AND try_cast(concat_ws('-', {year}, {month}, {day}) AS date) IS NOT NULL",
    )


def _interchangeable_day_groups() -> list[list[int]]:
    """Return groups of interchangeable calendar days, each day encoded as 100 * month + day."""
    groups = [[] for _ in range(6)]
    for day in (date(2001, 1, 1) + timedelta(offset) for offset in range(365)):
        groups[3 * (day.month > 9) + (day.day > 9) + (day.day > 12)].append(
            100 * day.month + day.day
        )
    return [*groups, [229]]


def _email_format() -> PiiFormat:
    """Build the email format, preserving the top-level domain."""
    tld = "substring_index(found, '.', -1)"
    prefix = f"left(found, length(found) - length({tld}))"
    pattern = r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    return PiiFormat(
        "email",
        pattern,
        _encode_characters_sql(prefix, any_script=True),
        f"{_decode_characters_sql(prefix)} || {tld}",
    )


def _credential_format(label_pattern: str, value_pattern: str) -> PiiFormat:
    """Build a credential format that preserves the label and all symbols, and keeps hexadecimal values hexadecimal."""
    label = f"regexp_extract(found, r'^(?:{label_pattern})', 0)"
    value = f"substr(found, length({label}) + 1)"
    fields = _encode_characters_sql(
        value, ("09", "af", "gz", "AF", "GZ"), any_script=True
    )
    return PiiFormat(
        "credential",
        f"(?:{label_pattern}){value_pattern}",
        fields,
        f"{label} || {_decode_characters_sql(value)}",
    )


def _secret_assignment_format() -> PiiFormat:
    """Build the format for assigned secrets of eight or more characters, up to the closing quote or whitespace.

    After a colon, the value must contain a digit or '=' to distinguish it from prose.
    """
    quotes = (r"\x22", r"\x27")
    unquoted_char = r"[^\s\x22\x27]"
    quoted_patterns = [
        rf"(?<={quote})(?=[^{quote}\n]{{8,}}+{quote})[^{quote}\n]*" for quote in quotes
    ]
    prose_guard = rf"(?:(?<== ?[\x22\x27]?)|(?={unquoted_char}{{0,255}}[0-9=]))"
    return _credential_format(
        r"(?i:password|passwd|secret|token|api[_-]?key)[\x22\x27]? ?[=:] ?[\x22\x27]?",
        rf"{prose_guard}(?:{'|'.join(quoted_patterns)}|(?={unquoted_char}{{8}}){unquoted_char}*)[\p{{L}}\p{{N}}]",
    )


FORMATS = (
    _secret_assignment_format(),
    _email_format(),
    _credential_format("AKIA", "[0-9A-Z]{16}"),
    _iban_format(_registered_iban_pattern()),
    _iban_format(r".{4}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d[0-9A-Z]{0,2})?)"),
    _card_format(),
    _ssn_format(),
    _date_format("ymd", "-/."),
    _date_format("mdy", "/"),
    _date_format("dmy", "-/."),
    _ip_address_format(),
    _north_american_phone_format(),
    _international_phone_format(),
)
# Every match contains one of these, and checking for them is far cheaper than running the full patterns.
_PREFILTER_CONDITION = "body RLIKE '[0-9@=]' OR contains(body, 'AKIA')"


def pseudonymize(
    documents: DataFrame, secret: str, *, text_column: str = "text"
) -> DataFrame:
    """Pseudonymize values that match FORMATS, and add the ``n_replaced`` and ``pseudonyms`` columns.

    A value must pass validation and not be adjacent to a letter or digit; numbers with a wrong check digit
    and invalid dates are left unchanged. Matching is attempted at every start position, so an invalid
    candidate cannot hide a valid value that it overlaps. If valid values overlap, the first is replaced.

    Null and empty texts pass through unchanged. Texts are never truncated, and rows are processed
    independently, so duplicate rows and extra columns need no special handling.

    The query plan contains a digest of the secret, so treat event logs as being as sensitive as the secret.
    """
    return _replace(documents, secret, text_column, backwards=False)


def restore(
    documents: DataFrame, secret: str, *, text_column: str = "text"
) -> DataFrame:
    """Reverse :func:`pseudonymize`. ``n_replaced`` counts the restored values.

    A pseudonym can happen to combine with the preceding number to form another valid value. The text alone
    cannot distinguish the two, so that value is restored instead.
    """
    return _replace(documents, secret, text_column, backwards=True).drop("pseudonyms")


def _replace(
    documents: DataFrame, secret: str, text_column: str, backwards: bool
) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    # Prepend a space because split() would drop a zero-width match at position 0.
    padded = "' ' || body"
    start_pattern = f"r'{_match_start_pattern()}'"
    candidates = f"IF({_PREFILTER_CONDITION}, regexp_extract_all({padded}, {start_pattern}, 1), array())"
    matches = f"transform({candidates}, ahead -> {_first_valid_match_sql()})"
    replaced = _let_sql(
        "gaps",
        f"split({padded}, {start_pattern})",
        _replace_matches_sql(key, backwards),
    )
    result_sql = f"IF(exists(finds, find -> find IS NOT NULL), {replaced}, struct(body AS text, array() AS made))"
    result_column = F.expr(
        _let_sql("body", f"`{text_column}`", _let_sql("finds", matches, result_sql))
    )
    output_columns = {
        text_column: F.col("n_replaced.text"),
        "n_replaced": F.size("n_replaced.made").cast("bigint"),
        "pseudonyms": F.col("n_replaced.made"),
    }
    # Store the intermediate struct under an output column name to avoid overwriting any other column.
    return documents.withColumn("n_replaced", result_column).withColumns(output_columns)


def _match_start_pattern() -> str:
    """Build a lookahead regex that captures, without consuming, the text at each position where a format matches.

    Only secret assignments are consumed: they need no validation, and may be long and contain many match starts.
    """
    any_format = "|".join(f"(?:{pii_format.pattern})" for pii_format in FORMATS)
    return rf"{_START}(?=((?:{any_format}){_END}(?s:.{{0,{_MAX_NUMBER_LENGTH}}})))(?:{FORMATS[0].pattern})?"


def _first_valid_match_sql() -> str:
    """Build SQL for the first valid (format, text) match at the start of ``ahead``, or null if there is none."""
    match_exprs = [
        _let_sql(
            "found",
            f"regexp_extract(ahead, r'^(?:{pii_format.pattern}){_END}', 0)",
            f"IF(IF(found = '', false, {pii_format.valid}), struct({index} AS format, found AS text), NULL)",
        )
        for index, pii_format in enumerate(FORMATS)
    ]
    return f"coalesce({', '.join(match_exprs)})"


def _replace_matches_sql(key: str, backwards: bool) -> str:
    """Build SQL for the new text and its pseudonyms (``made``) from the matches (``finds``) and the ``gaps``."""
    segment = "struct(find AS find, IF(find.format = 0, find.text, '') || gaps[at + 1] AS text)"
    pseudonym = _let_sql(
        "found",
        "one.find.text",
        _let_sql("new", _pseudonym_sql(key, backwards), "IF(new = found, NULL, new)"),
    )
    replacement = f"""CASE WHEN covered > 0 OR one.find IS NULL
                    THEN struct('' AS old, string(NULL) AS new, substr(one.text, covered + 1) AS rest)
                    ELSE struct(one.find.text AS old, {pseudonym} AS new,
                                substr(one.text, length(one.find.text) + 1) AS rest) END"""
    replacements = f"zip_with(stretches, {_overlap_lengths_sql()}, (one, covered) -> {replacement})"
    text = "substr(gaps[0], 2) || array_join(transform(swaps, swap -> coalesce(swap.new, swap.old) || swap.rest), '')"
    result = _let_sql(
        "swaps",
        replacements,
        f"struct({text} AS text, filter(swaps.new, new -> new IS NOT NULL) AS made)",
    )
    return _let_sql("stretches", f"transform(finds, (find, at) -> {segment})", result)


def _overlap_lengths_sql() -> str:
    """Build SQL for how far an earlier match overlaps each segment between consecutive match starts (``stretches``).

    ``aggregate`` copies its accumulator on every step, so the array is built in small batches.
    """
    last_overlap = "element_at(part, -1)"
    next_overlap = f"greatest(IF({last_overlap} > 0, {last_overlap}, length(one.find.text)) - length(one.text), 0)"
    batch = f"slice(stretches, size(known), {_MATCH_BATCH_SIZE})"
    batch_overlaps = f"aggregate({batch}, slice(known, -1, 1), (part, one) -> part || array({next_overlap}))"
    append_batch = (
        f"(known, ignored) -> known || slice({batch_overlaps}, 2, {_MATCH_BATCH_SIZE})"
    )
    return f"slice(aggregate(sequence(1, size(stretches), {_MATCH_BATCH_SIZE}), array(0), {append_batch}), 1, size(stretches))"


def _pseudonym_sql(key: str, backwards: bool) -> str:
    """Build SQL for the pseudonym of ``found``, using the format matched in the segment ``one``."""

    def build_format_case(attribute: str) -> str:
        when_clauses = [
            f"WHEN {index} THEN {getattr(pii_format, attribute)}"
            for index, pii_format in enumerate(FORMATS)
        ]
        return f"CASE one.find.format {' '.join(when_clauses)} END"

    kind = f"array({', '.join(repr(pii_format.kind) for pii_format in FORMATS)})[one.find.format]"
    permuted = _let_sql(
        "fields",
        build_format_case("fields"),
        _feistel_sql(f"'{key}' || {kind}", backwards),
    )
    return _let_sql("numbers", permuted, build_format_case("written"))


def _feistel_sql(key: str, backwards: bool) -> str:
    """Build SQL to permute ``fields``. Rounds alternately shift even and odd positions by a keyed hash of the rest."""
    rounds = (
        f"sequence({FEISTEL_ROUNDS - 1}, 0)"
        if backwards
        else f"sequence(0, {FEISTEL_ROUNDS - 1})"
    )
    fixed_half = "array_join(transform(state, (held, at) -> IF(at % 2 = turn % 2, '', string(held))), ',')"
    seed = f"sha2(concat_ws(':', {key}, string(turn), {fixed_half}), 256)"
    shift = "bigint(conv(left(sha2(seed || at, 256), 15), 16, 10))"
    shifted = f"IF(at % 2 = turn % 2, int(pmod(held {'-' if backwards else '+'} {shift}, fields[at].radix)), held)"
    step = _let_sql("seed", seed, f"transform(state, (held, at) -> {shifted})")
    state = f"aggregate({rounds}, transform(fields, field -> field.number - field.low), (state, turn) -> {step})"
    return f"zip_with({state}, fields, (held, field) -> held + field.low)"
