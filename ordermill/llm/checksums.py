"""Checksum and format validators that filter out false positives when detecting identifiers."""

from __future__ import annotations

import ipaddress
import re


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Validate a payment card's Luhn checksum (ISO/IEC 7812), which doubles every second digit from the right."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate an IBAN's length and mod-97 checksum (ISO 13616), ignoring spaces."""
    iban = account.replace(" ", "")
    if not 15 <= len(iban) <= 34:
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def is_card_number(text: str, min_digits: int, max_digits: int) -> bool:
    digits = extract_digits(text)
    return min_digits <= len(digits) <= max_digits and passes_luhn(digits)


def is_ipv4(text: str) -> bool:
    """Return whether every octet is at most 255. Leading zeros are allowed."""
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def is_social_security_number(text: str) -> bool:
    """Return whether a US SSN (``AAA-GG-SSSS``) is outside the ranges that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
