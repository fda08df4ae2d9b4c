"""Detection patterns, validation and format-preserving permutations for each PII type.

A rewriter takes the matched text and a cipher, and returns the pseudonym or None if the value fails
validation. Pseudonyms also pass validation, so the inverse cipher restores the original value.
"""

import re
import string
from datetime import date
from itertools import pairwise

from ledgerlens.llm.feistel import FeistelCipher

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()

# Date formats, in order of precedence.
_YEAR = r"(?P<year>[0-9]{4})"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_DAY = r"(?P<day>[0-9]{1,2})"
_MONTH = r"(?P<month>[0-9]{1,2})"
_DAY_FIRST = f"{_DAY}/{_MONTH}/{_YEAR}"
_DATE_FORMATS = (
    f"{_YEAR}-{_MONTH}-{_DAY}",
    f"{_YEAR}/{_MONTH}/{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    _DAY_FIRST,
    rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    f"{_DAY} {_MONTH_NAME} {_YEAR}",
    f"{_MONTH_NAME} {_DAY}, {_YEAR}",
)

# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Characters in names and access tokens are replaced with characters from the same class.
_NAME_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
)
_TOKEN_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)

# Maximum characters of a secret to permute as one integer. The cost is quadratic in this size.
_SECRET_CHUNK_SIZE = 512


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _permute_digits(digits: str, cipher: FeistelCipher, tweak: str) -> str:
    return str(cipher.permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))


def _permute_characters(
    value: str, classes: tuple[str, ...], cipher: FeistelCipher, tweak: str
) -> str:
    """Permute characters, preserving class and case. Those outside ``classes`` are unchanged."""
    lowered = [c.lower() if c.lower().upper() == c else c for c in value]
    alphabets = [next((chars for chars in classes if c in chars), [c]) for c in lowered]
    permuted = cipher.permute_symbols(lowered, alphabets, tweak)
    return "".join(
        new if lower == old else new.upper()
        for old, lower, new in zip(value, lowered, permuted)
    )


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _permute_card_number(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, keeping the leading network digit and recomputing the check digit."""
    digits = _extract_digits(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_digits(value, payload + luhn_check_digit(payload))


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IBAN and recompute its check digits, keeping the country and other letters."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if (
        not _extract_digits(account)
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    digits = _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    return _replace_digits(
        value, _iban_check_digits(country, _replace_digits(account, digits)) + digits
    )


def _is_valid_ssn(number: int) -> bool:
    area = number // 10**6
    group = number // 10**4 % 100
    serial = number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    number = int(_extract_digits(value))
    if not _is_valid_ssn(number):
        return None
    return _replace_digits(
        value, f"{cipher.permute(number, 10**9, 'ssn', _is_valid_ssn):09}"
    )


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving a +1 or delimited country code.

    This keeps the national and international forms of a number consistent.
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    country = re.match(r"\+(1|[0-9]{1,3}(?![0-9]))", value)
    prefix_len = len(country[1]) if country else 2 * value.startswith("+")
    return _replace_digits(
        value,
        digits[:prefix_len] + _permute_digits(digits[prefix_len:], cipher, "phone"),
    )


def _permute_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv4 address, preserving the digit count of each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTET_RANGES[len(part)] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date within the years 1900 to 2099, preserving its input format."""
    for date_format in _DATE_FORMATS:
        match = re.fullmatch(date_format, value)
        if match and (day_offset := _day_number(match)) is not None:
            break
    else:
        return None

    def can_round_trip(number: int) -> bool:
        return (
            date_format != _DAY_FIRST or date.fromordinal(_FIRST_DAY + number).day > 12
        )

    day_offset = cipher.permute(
        day_offset, _LAST_DAY - _FIRST_DAY + 1, "date", can_round_trip
    )
    new_date = date.fromordinal(_FIRST_DAY + day_offset)
    if match["month"] in _MONTHS:
        month = _MONTHS[new_date.month - 1]
        width = 1 + match["day"].startswith("0")
    else:
        width = min(len(match["day"]), len(match["month"]))
        month = f"{new_date.month:0{width}}"
    replacements = {
        "year": str(new_date.year),
        "month": month,
        "day": f"{new_date.day:0{width}}",
    }
    for name in sorted(replacements, key=match.start, reverse=True):
        value = (
            value[: match.start(name)] + replacements[name] + value[match.end(name) :]
        )
    return value


def _day_number(match: re.Match) -> int | None:
    month = match["month"]
    month_number = _MONTHS.index(month) + 1 if month in _MONTHS else int(month)
    try:
        ordinal = date(int(match["year"]), month_number, int(match["day"])).toordinal()
    except ValueError:
        return None
    return ordinal - _FIRST_DAY if _FIRST_DAY <= ordinal <= _LAST_DAY else None


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute the local part of an email address with a per-domain tweak, keeping the domain."""
    local_part, domain = value.split("@")
    return f"{_permute_characters(local_part, _NAME_CHAR_CLASSES, cipher, f'email {domain.lower()}')}@{domain}"


def _permute_secret(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a key, token or password value. Values without digits are skipped as ordinary words.

    Long values are permuted in chunks, each with its own tweak. Chunks are evenly sized because a
    short trailing chunk would often map to itself.
    """
    if not _extract_digits(value):
        return None
    n_chunks = -(-len(value) // _SECRET_CHUNK_SIZE)
    bounds = [len(value) * i // n_chunks for i in range(n_chunks + 1)]
    tweaks = ["secret", *(f"secret {i}" for i in range(1, n_chunks))]
    return "".join(
        _permute_characters(value[start:end], _TOKEN_CHAR_CLASSES, cipher, tweak)
        for (start, end), tweak in zip(pairwise(bounds), tweaks)
    )


def _permute_access_key(value: str, cipher: FeistelCipher) -> str:
    """Permute a cloud access key id, preserving its four-letter prefix."""
    return value[:4] + _permute_characters(
        value[4:], _NAME_CHAR_CLASSES, cipher, "access key"
    )


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds to avoid matching inside a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][-./])(?:{pattern})(?![0-9]|[-./][0-9])"


# Pattern and rewriter for each format. An optional capture group selects the value within the
# match. When matches overlap, the format listed first takes precedence, but the remaining parts
# of a secret are still replaced.
FORMATS = {
    "email": (
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "access_key": (_with_token_boundaries("AKIA[0-9A-Z]{16}"), _permute_access_key),
    "secret": (
        r"(?i:key|token|secret|password)[\"']? ?[:=] ?[\"']?([0-9A-Za-z_+/-]{16,})",
        _permute_secret,
    ),
    "iban": (
        _with_token_boundaries(
            r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?"
        ),
        _permute_iban,
    ),
    "card": (
        _with_token_boundaries(
            r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5}"
        ),
        _permute_card_number,
    ),
    "ssn": (_with_token_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), _permute_ssn),
    "ip": (
        _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _permute_ip_address,
    ),
    "date": (
        _with_token_boundaries(re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_FORMATS))),
        _permute_date,
    ),
    "phone": (
        _with_token_boundaries(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
            r"|\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}"
        ),
        _permute_phone,
    ),
}
