"""Keyed, format-preserving surrogates for personally identifiable information (PII).

A surrogate is a function of the secret key, the entity's kind and canonical value, and the attempt number. It preserves
the script and gender of a name, the country of a phone or account number, the street type, the prefix of an access key
and the validity of any check digit. A format can run out of unused values, so later attempts generate longer ones.
"""

import hashlib
import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Sequence
from functools import cache

from deedflow.llm.person_names import CASE_ENDING, GIVEN_NAMES, HAN_SURNAMES, NAME_KINDS
from deedflow.llm.pii_detection import (
    SECRET_PREFIX,
    STREET_ENDING,
    STREET_WORD,
    iban_remainder,
    lacks_country_code,
    luhn_remainder,
)

_ATTEMPTS_PER_LENGTH = 16

# Consonants, vowels and gendered given-name suffixes for generated names, by script.
_PHONEMES = {
    "latin": ("bdfgklmnprstv", "aeiou", {"female": "a", "male": "o", "neutral": "en"}),
    "cyrillic": (
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": "а", "male": "ий", "neutral": "и"},
    ),
    "greek": ("βγδκλμνπρστφ", "αειο", {"female": "α", "male": "ος", "neutral": "ι"}),
}
# Surname suffixes that indicate gender.
_SURNAME_ENDING = re.compile(r"(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|[ηή]ς|ο[υύ]|[ηή])$")
# Country calling codes have three digits, except for those listed here. A national number keeps its region prefix.
_CALLING_CODE = re.compile(
    r"0\d|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
# The identifying part of a street name, excluding street-type words and suffixes.
_STREET_NAME = re.compile(
    rf"\b(?!(?:{STREET_WORD})\b)[^\W\d_]+?(?=(?:{STREET_ENDING})?\b)"
)


class _KeyedRandom:
    """A deterministic pseudorandom generator whose output cannot be predicted or reproduced without the key."""

    def __init__(self, key: bytes, message: str) -> None:
        self._seed = hmac.digest(key, message.encode(), "sha256")
        self._throws = 0

    def pick[T](self, options: Sequence[T]) -> T:
        self._throws += 1
        digest = hashlib.blake2b(
            self._throws.to_bytes(8), key=self._seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest) % len(options)]

    def scramble(self, text: str, hexadecimal: bool = False) -> str:
        """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""
        return "".join(
            self.pick(_replacement_alphabet(character, hexadecimal))
            for character in text
        )


def invent(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for ``value`` in canonical form."""
    rng = _KeyedRandom(key, f"{kind}:{attempt}:{value}")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        use_name_pool = attempt == 0 and _find_name_pool(value)
        return (
            _pick_listed_name(key, value)
            if use_name_pool
            else _generate_name(rng, kind, value, extra_length)
        )
    match kind:
        case "email":
            mailbox, _, tld = value.rpartition(".")
            return f"{rng.scramble('a' * extra_length + mailbox)}.{tld}"
        case "phone":
            calling_code = _CALLING_CODE.match(value)[0]
            return calling_code + rng.scramble(
                value[len(calling_code) :] + "0" * extra_length
            )
        case "card":
            digits = value[0] + rng.scramble(value[1:-1] + "0" * extra_length)
            candidates = (digits + check_digit for check_digit in string.digits)
            return next(
                number
                for number in candidates
                if luhn_remainder(number) == luhn_remainder(value)
            )
        case "iban":
            account = rng.scramble(value[4:] + "0" * extra_length)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
            choices = (
                (
                    range(256 * extra_length)
                    if extra_length
                    else ranges_by_width[len(octet)]
                )
                for octet in value.split(".")
            )
            return ".".join(str(rng.pick(octets)) for octets in choices)
        case "address":
            return _generate_address(rng, value, extra_length)
        case "mac":
            return rng.scramble(value + "0" * extra_length, hexadecimal=True)
        case "ipv6":
            template = ipaddress.IPv6Address(value).exploded if extra_length else value
            return str(ipaddress.IPv6Address(rng.scramble(template, hexadecimal=True)))
    prefix = re.match(f"(?:{SECRET_PREFIX})?", value)[0]
    return prefix + rng.scramble(
        value[len(prefix) :] + "0" * extra_length, set(value) <= set(string.hexdigits)
    )


def match_format(written: str, kind: str, surrogate: str) -> str:
    """Apply the capitalisation, spacing and punctuation of the mention ``written`` to a canonical surrogate."""
    if kind == "address":
        return " ".join(map(_match_case, written.split(" "), surrogate.split(" ")))
    if kind in ("phone", "card", "ssn", "iban", "mac"):
        characters = iter(
            surrogate[1:]
            if kind == "phone" and lacks_country_code(written)
            else surrogate
        )
        formatted = "".join(
            next(characters) if old.isalnum() else old for old in written
        ) + "".join(characters)
        return _match_case(written, formatted)
    if kind == "secret":
        return surrogate
    if written.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.title()
    return _match_case(written, surrogate)


def match_declension(written: str, value: str, surrogate: str) -> str:
    """Inflect a Russian name's surrogate to the mention's grammatical case, if the mention differs from ``value``."""
    ending = CASE_ENDING.search(written.lower()) if written.lower() != value else None
    return CASE_ENDING.sub("", surrogate) + ending[0] if ending else surrogate


def _match_case(written: str, surrogate: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(written.ljust(len(surrogate)), surrogate)
    )


def script_of(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0].lower()


@cache
def _replacement_alphabet(character: str, hexadecimal: bool) -> str:
    """Return the characters that may replace ``character``."""
    if character in string.digits:
        return string.digits
    if not character.isalnum():
        return character
    if script_of(character) == "latin":
        letters = (
            string.ascii_uppercase if character.isupper() else string.ascii_lowercase
        )
        return letters[:6] if hexadecimal else letters
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    char_class = script_of(character), unicodedata.category(character)
    return "".join(
        other
        for other in block
        if (script_of(other), unicodedata.category(other)) == char_class
    )


def _find_name_pool(name: str) -> list[str] | None:
    return next((names for names in GIVEN_NAMES.values() if name in names), None)


def _pick_listed_name(key: bytes, name: str) -> str:
    """Map a name to another of the same gender and script, using a keyed cyclic permutation of its name pool."""
    shuffled_names = sorted(
        _find_name_pool(name),
        key=lambda other: hmac.digest(key, other.encode(), "sha256"),
    )
    return shuffled_names[shuffled_names.index(name) - 1]


def _generate_address(rng: _KeyedRandom, address: str, extra_length: int) -> str:
    """Generate an address with a random house number and a pronounceable street name of the same length."""

    def replace_number(number: re.Match) -> str:
        return rng.pick(string.digits[1:]) + rng.scramble(
            "0" * (len(number[0]) - 1 + extra_length)
        )

    def replace_street_name(name: re.Match) -> str:
        return "".join(rng.pick(_PHONEMES["latin"][i % 2]) for i in range(len(name[0])))

    return _STREET_NAME.sub(
        replace_street_name, re.sub(r"\d+", replace_number, address)
    )


def _generate_name(rng: _KeyedRandom, kind: str, name: str, extra_length: int) -> str:
    if kind == "surname" and name in HAN_SURNAMES and not extra_length:
        return rng.pick(HAN_SURNAMES)
    if script_of(name[0]) not in _PHONEMES:
        return rng.scramble(name + name[0] * extra_length)
    consonants, vowels, endings = _PHONEMES[script_of(name[0])]

    def generate_part(part: str) -> str:
        ending_match = _SURNAME_ENDING.search(part)
        ending = endings.get(
            kind.removesuffix("_name"), ending_match[0] if ending_match else ""
        )
        n_syllables = max(2, (len(part) - len(ending)) // 2) + extra_length
        return (
            "".join(map(rng.pick, [consonants, vowels] * n_syllables + [consonants]))
            + ending
        )

    return "-".join(map(generate_part, name.split("-")))
