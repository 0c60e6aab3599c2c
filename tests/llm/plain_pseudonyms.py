"""Pure-Python reference pseudonymizer (brute-force scanner and Feistel network) for a few formats. Values are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable
from datetime import date, timedelta

Field = tuple[int, int, int]
Permute = Callable[[str, list[Field]], list[int]]


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def feistel(key: str, fields: list[Field]) -> list[int]:
    state = [value - low for value, low, _ in fields]
    for round_no in range(10):
        fixed_half = ",".join(
            "" if i % 2 == round_no % 2 else str(offset)
            for i, offset in enumerate(state)
        )
        seed = _sha256_hex(f"{key}:{round_no}:{fixed_half}")
        for i in range(round_no % 2, len(state), 2):
            state[i] = (state[i] + int(_sha256_hex(f"{seed}{i}")[:15], 16)) % fields[i][
                2
            ]
    return [offset + low for offset, (_, low, _) in zip(state, fields)]


def _append_luhn_digit(digits: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return f"{digits}{-total % 10}"


def _build_belgian_iban(account: str) -> str:
    return f"BE{98 - int(account + '111400') % 97:02d}{account}"


def _format_iban(compact: str) -> str:
    return " ".join(re.findall("....", compact))


def _permute_digits(permute: Permute, kind: str, digits: str) -> str:
    return "".join(map(str, permute(kind, [(int(digit), 0, 10) for digit in digits])))


def _pseudonymize_card(found: str, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", found)
    new_digits = iter(
        _append_luhn_digit(digits[0] + _permute_digits(permute, "card", digits[1:-1]))
    )
    return (
        re.sub(r"\d", lambda _: next(new_digits), found)
        if _append_luhn_digit(digits[:-1]) == digits
        else None
    )


def _pseudonymize_iban(found: str, permute: Permute) -> str | None:
    account = found.replace(" ", "")[4:]
    return (
        _format_iban(_build_belgian_iban(_permute_digits(permute, "iban", account)))
        if _format_iban(_build_belgian_iban(account)) == found
        else None
    )


def _pseudonymize_date(found: str, permute: Permute) -> str | None:
    def classify_date(day: date) -> tuple:
        return day.month > 9, day.day > 9, day.day > 12

    first, second, year = found.split("/")
    for month_first in (True, False):
        month, day = (first, second) if month_first else (second, first)
        days = [date(2001, 1, 1) + timedelta(offset) for offset in range(365)]
        for parsed in [
            d
            for d in days
            if (d.month, d.day) == (int(month), int(day)) and 1900 <= int(year) < 2100
        ]:
            candidates = [d for d in days if classify_date(d) == classify_date(parsed)]
            year, index = permute(
                "date",
                [
                    (int(year), 1900, 200),
                    (candidates.index(parsed), 0, len(candidates)),
                ],
            )
            month, day = str(candidates[index].month).zfill(len(month)), str(
                candidates[index].day
            ).zfill(len(day))
            return f"{month}/{day}/{year}" if month_first else f"{day}/{month}/{year}"
    return None


_FORMATS = [
    (re.compile(r"BE\d\d( \d{4}){3}\b"), _pseudonymize_iban),
    (re.compile(r"(?!(19|20)\d\d( \d{4}){4}\b)\d{4}( \d{4}){3}\b"), _pseudonymize_card),
    (re.compile(r"\d\d?/\d\d?/\d{4}\b"), _pseudonymize_date),
]


def pseudonymize(text: str, secret: str) -> str:
    def permute(kind: str, fields: list[Field]) -> list[int]:
        return feistel(_sha256_hex(secret) + kind, fields)

    last_end = 0
    for start in [word.start() for word in re.finditer(r"\w+", text)]:
        for pattern, replace in _FORMATS:
            if (
                start >= last_end
                and (match := pattern.match(text, start))
                and (pseudonym := replace(match[0], permute))
            ):
                text, last_end = (
                    text[:start] + pseudonym + text[match.end() :],
                    match.end(),
                )
    return text


def random_token(rng: random.Random) -> str:
    """Return a valid value, an invalid look-alike, or a filler number or word."""

    def random_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    date_str = f"{rng.choice([3, 9, 12, 13, 28, 30, 31])}/{rng.randrange(1, 15):02d}/{rng.randrange(1890, 2110)}"
    values = [
        _format_iban(_append_luhn_digit(random_digits(15))),
        _format_iban(random_digits(16)),
        _format_iban(_build_belgian_iban(random_digits(12))),
        date_str,
    ]
    return rng.choice(
        [*values, random_digits(4), random_digits(4), "2024", random_digits(2), "and"]
    )
