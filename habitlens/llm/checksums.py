"""Validators that filter false positives out of pattern-matched identifiers."""

import math
from collections import Counter

_MIN_ENTROPY_BITS_PER_CHAR = 3.0


def passes_luhn(number: str) -> bool:
    """Check that the last digit is a valid Luhn check digit."""
    reversed_digits = _extract_digits(number)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Check that an IBAN has a plausible length and valid mod-97 check digits."""
    normalized = account.replace(" ", "").replace("-", "")
    digits = "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
    return 15 <= len(normalized) <= 34 and int(digits) % 97 == 1


def is_card_number(number: str) -> bool:
    """Check that the number has 14 to 19 digits and passes the Luhn check."""
    return 14 <= len(_extract_digits(number)) <= 19 and passes_luhn(number)


def is_phone_number(number: str) -> bool:
    """Check that the number has 10 to 15 digits."""
    return 10 <= len(_extract_digits(number)) <= 15


def is_ip_address(address: str) -> bool:
    """Check that every IPv4 octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_routing_number(number: str) -> bool:
    """Validate the ABA routing number checksum, which uses repeating weights 3, 7, 1."""
    checksum = sum(
        digit * weight for digit, weight in zip(_extract_digits(number), (3, 7, 1) * 3)
    )
    return checksum > 0 and checksum % 10 == 0


def is_social_security_number(number: str) -> bool:
    """Check that the SSN area, group and serial numbers are all in issuable ranges."""
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(token: str) -> bool:
    """Check that the token mixes digits and non-digits with the entropy of a generated key."""
    probabilities = [count / len(token) for count in Counter(token).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return (
        0 < len(_extract_digits(token)) < len(token)
        and entropy >= _MIN_ENTROPY_BITS_PER_CHAR
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]
