"""Detect PII in text: contact details, street and network addresses, account numbers, secrets and names.

Each match is normalized to a canonical value, so different formats of the same entity compare equal. Every pattern
scans a run of characters once and further validation happens afterwards, so detection runs in linear time.
"""

import ipaddress
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from deedflow.llm.person_names import find_names

# Prefixes of well-known access key formats.
SECRET_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_live_|sk-"

# Street name keywords in English, French and Spanish, and street name suffixes in German.
_AFTER_NAME = "Street|Road|Avenue|Lane|Boulevard|Drive"
_AFTER_NUMBER = "rue|avenue|boulevard|impasse|quai"
_BEFORE_NAME = "Calle|Avenida|Plaza|Paseo"
_PARTICLE = "de|del|des|du|la|las|los"
STREET_WORD = "|".join([_AFTER_NAME, _AFTER_NUMBER, _BEFORE_NAME, _PARTICLE]).lower()
STREET_ENDING = "straße|strasse|gasse|allee|platz|weg"

_PROPER_NOUN = r"[A-ZÀ-ÖØ-Þ][^\W\d_]+"
_STREET_NAME_PHRASE = rf"(?: (?:{_PARTICLE})){{0,2}}(?: {_PROPER_NOUN}){{1,3}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[^\W_][\w-]*(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "password": r"(?i:passw(?:or)?d)[\"']?\s?[:=]\s?[\"']?(?P<value>[^\s\"',;]{6,})",
    "secret": (
        r"(?i:(?:token|secret|(?:api|access|private)[_-]?key)[\"']?\s?[:=]\s?[\"']?|bearer\s)"
        r"(?P<value>[^\s\"',;]{8,})"
    ),
    "access_key": rf"\b(?:{SECRET_PREFIX})(?P<body>[A-Za-z0-9_-]{{16,}})",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    "mac": r"(?<![\w:-])[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\1){4}[0-9A-Fa-f]{2}(?!\w|[:-]\w)",
    "ipv6": r"(?<![\w:])(?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{1,4}(?![\w:]|\.\d)",
    "ipv4": rf"(?<!\w)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "card": r"(?<![\w+])(?<!\d\.)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "phone": (
        r"(?<![\w+])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|(?<!\d[ .-])(?:[2-9]\d\d \d{3} \d{4}|0[1-9]\d{0,3}([ .-])\d{2,8}(?:\1\d{2,4}){0,3})(?![ .:-]\d)"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})(?!\d)"
    ),
    # An address match must not consume the start of another entity, or the rest of that entity would be left exposed.
    "address": (
        rf"\b(?:\d{{1,5}}(?:(?: {_PROPER_NOUN}){{1,3}} (?:{_AFTER_NAME})|,? (?:{_AFTER_NUMBER}){_STREET_NAME_PHRASE})"
        rf"|(?:(?:{_BEFORE_NAME}){_STREET_NAME_PHRASE},?|{_PROPER_NOUN}(?:{STREET_ENDING})) \d{{1,4}}(?![ .:-]\d|[:-]\w))"
        r"(?!\w|[\w.%+-]{0,64}@)"
    ),
}
_PATTERNS = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
_PREFILTER_TOKENS = (
    "@",
    ":",
    "=",
    *"0123456789",
    "AKIA",
    "ASIA",
    "AIza",
    "_",
    "xox",
    "sk-",
)
_PREFILTER = re.compile("|".join(_PREFILTER_TOKENS))

_BASE64 = "[A-Za-z0-9+/=]++"
_KEY_BLOCK = re.compile(
    rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----\s++({_BASE64}(?:[\r\n]++{_BASE64})*+)"
)
_CARD_CUE = re.compile(r"(?i)card|visa|amex|maestro|karte|carte|tarjeta")
_CUE_WINDOW_CHARS = 40
_USUAL_CARD_DIGITS = 16


class Mention(NamedTuple):
    """An entity at ``text[start:end]``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(
    text: str, gazetteer: Mapping[str, str] | None = None
) -> list[Mention]:
    """Return PII mentions in text order. Overlaps are resolved by earliest start, then by longest span."""
    mentions = []
    names = map(Mention._make, find_names(text, gazetteer or {}))
    for mention in sorted(
        [*_find_private_keys(text), *_find_pattern_mentions(text), *names],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def lacks_country_code(phone: str) -> bool:
    """Return whether a number is North American without country code 1. A trunk prefix 0 means the country is unknown."""
    return not phone.startswith(("+", "0"))


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_private_keys(text: str) -> Iterator[Mention]:
    for match in _KEY_BLOCK.finditer(text) if "PRIVATE KEY" in text else ():
        yield Mention(*match.span(1), "secret", match[1])


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    """Yield fixed-format entities. Each fits on one line and contains a token that is much cheaper to prefilter on."""
    if not any(token in text for token in _PREFILTER_TOKENS):
        return
    position = 0
    while token_match := _PREFILTER.search(text, position):
        line_start = text.rfind("\n", 0, token_match.start()) + 1
        position = (
            line_end
            if (line_end := text.find("\n", token_match.end())) >= 0
            else len(text)
        )
        for kind, pattern in _PATTERNS.items():
            for match in pattern.finditer(text, line_start, position):
                span = match.span("value" if "value" in pattern.groupindex else 0)
                if _has_evidence(kind, match) and (
                    value := _canonicalize(kind, text[slice(*span)])
                ):
                    yield Mention(
                        *span,
                        "secret" if kind in ("access_key", "password") else kind,
                        value,
                    )


def _has_evidence(kind: str, match: re.Match) -> bool:
    """Return whether a match passes the false-positive checks for its kind."""
    match kind:
        case "secret":
            return any(map(str.isdigit, match["value"]))
        case "password":
            prefix = match.string[match.start() : match.start("value")]
            return not (
                prefix.endswith(": ")
                and re.fullmatch(r"[A-Za-z][a-z]*[.!?]?", match["value"])
            )
        case "access_key":
            return any(
                character.isdigit() or character.isupper()
                for character in match["body"]
            )
        case "phone":
            return (
                not match[0].startswith("0")
                or 10 <= sum(map(str.isdigit, match[0])) <= 12
            )
        case "card":
            # Grouped or standard-length numbers skip the Luhn check, since a mistyped number can still expose a card.
            digits = match[0]
            cue_match = _CARD_CUE.search(
                match.string, max(match.start() - _CUE_WINDOW_CHARS, 0), match.start()
            )
            is_standard_format = (
                not digits.isdigit() or len(digits) == _USUAL_CARD_DIGITS
            )
            return (
                is_standard_format
                or bool(cue_match)
                or digits[0] in "3456"
                and luhn_remainder(digits) == 0
            )
    return True


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical value of a mention, or None if it fails validation."""
    match kind:
        case "email" | "address":
            return raw_value.lower()
        case "mac":
            return re.sub("[:-]", "", raw_value.lower())
        case "iban":
            iban = raw_value.replace(" ", "")
            return (
                iban
                if iban.isascii() and len(iban) >= 15 and iban_remainder(iban) == 1
                else None
            )
        case "ipv4":
            return ".".join(str(int(octet)) for octet in raw_value.split("."))
        case "ipv6":
            try:
                return (
                    str(ipaddress.IPv6Address(raw_value))
                    if re.search(r"\w{4}", raw_value)
                    else None
                )
            except ValueError:
                return None
        case "card" | "ssn" | "phone":
            digits = "".join(
                str(int(character)) for character in raw_value if character.isdecimal()
            )
            return (
                "1" + digits
                if kind == "phone" and lacks_country_code(raw_value)
                else digits
            )
    return raw_value
