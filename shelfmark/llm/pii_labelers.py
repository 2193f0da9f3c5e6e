"""PII candidate span generation and the noisy labelers that vote on each candidate.

The patterns deliberately favor recall over precision. Each labeler votes +1 (PII), -1 (not PII) or
0 (abstain); `weak_supervision` estimates the accuracy of each labeler.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

LABELERS = ("validator", "format", "gazetteer", "cue", "counter_cue")
# Prior accuracy of each labeler, in `LABELERS` order.
PRIOR_ACCURACY = (0.92, 0.7, 0.7, 0.85, 0.85)

_CONTEXT_CHARS = 40

# Gazetteers: common top-level domains, given names, surnames and street suffixes.
_TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov io info de fr es uk it nl ca au in jp br".split()
)
_GIVEN_NAMES = frozenset(
    """alice ahmed ana andrew anna barbara carlos carmen charles daniel david elizabeth emily emma
    hans james jane jean jennifer jessica john jose joseph juan julia laura linda lisa luis maria
    marie mary michael mohammed olivia patricia paul peter pierre priya richard robert sarah sophie
    stefan susan thomas ursula wei william""".split()
)
_SURNAMES = frozenset(
    """anderson bernard brown chen davis doe dubois fernandez fischer garcia gonzalez johnson jones
    khan kim kumar lee lopez martin martinez meyer miller müller nguyen patel rodriguez rossi
    schmidt schneider silva singh smith taylor wang weber williams wilson""".split()
)
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Place|Way"
)
# Issuer prefixes of the major card networks, and the countries with the most IBAN accounts.
_CARD_ISSUER_PREFIXES = (
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "34",
    "37",
    "35",
    "6011",
    "62",
    "65",
)
_IBAN_COUNTRIES = tuple("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())
# Context words indicating that the following number or name is not PII.
_COUNTER_CUE = re.compile(
    r"(?i)\b(order|invoice|isbn|sku|serial|version|release|build|section|chapter|tracking|part)"
    r"\W*(?:number|no|id)?\W*$"
)


def _abstain(span: str) -> None:
    return None


class EntityType(NamedTuple):
    """Matching and labeling rules for one entity type. Checks return True, False or None (abstain).

    Candidates come from the named group `span` of `pattern`, which only runs on texts that match
    the `hint` prefilter. If `certain` is set, every span that passes `validator` is accepted
    regardless of the other votes.
    """

    name: str
    pattern: str
    hint: str
    cue: str
    format: Callable[[str], bool | None] = _abstain
    validator: Callable[[str], bool | None] = _abstain
    gazetteer: Callable[[str], bool | None] = _abstain
    certain: bool = False


class CandidateSpan(NamedTuple):
    """A candidate of type `ENTITY_TYPES[kind]`, with one vote per labeler and surrounding context."""

    kind: int
    start: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    before: str
    after: str


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _make_format_check(
    pattern: str, on_mismatch: bool | None = False
) -> Callable[[str], bool | None]:
    return lambda span: True if re.fullmatch(pattern, span) else on_mismatch


def _is_luhn_valid(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda span: min_digits <= len(
        _extract_digits(span)
    ) <= max_digits and _is_luhn_valid(_extract_digits(span))


def _has_issuer_prefix(span: str) -> bool:
    return 13 <= len(_extract_digits(span)) <= 19 and span.startswith(
        _CARD_ISSUER_PREFIXES
    )


def _has_valid_octets(span: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split("."))


def _is_public_address(span: str) -> bool:
    try:
        return ipaddress.ip_address(span).is_global
    except ValueError:
        return False


def _is_ipv6(span: str) -> bool:
    try:
        return ipaddress.ip_address(span).version == 6
    except ValueError:
        return False


def _has_valid_iban_checksum(span: str) -> bool:
    iban = span.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _has_known_tld(span: str) -> bool:
    return re.split(r"\W+", span)[-1].lower() in _TOP_LEVEL_DOMAINS


def _is_known_name(span: str) -> bool | None:
    given_name, surname = span.lower().split(" ")
    return given_name in _GIVEN_NAMES or (None if surname in _SURNAMES else False)


def _reject_repeated_words(span: str) -> bool | None:
    return None if len(set(span.split(" "))) > 1 else False


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_EMAIL_CUE = "e-?mail|mail|contact|write|reach"
_IP_CUE = "ip|host|server|client|address|login"
_CARD_CUE = "card|visa|mastercard|amex|credit|debit|payment"
_PHONE_CUE = "phone|tel|call|mobile|cell|fax|contact"

# Lookbehinds and alternatives that consume a failed match are only there to keep matching linear.
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?P<span>{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|{_EMAIL_LOCAL_CHAR}++",
        "@",
        _EMAIL_CUE,
        _make_format_check(r"\w[^@]*@.*\.[A-Za-z]{2,}"),
        lambda span: True,
        _has_known_tld,
        certain=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])(?P<span>[0-9]++(?:\.[0-9]++){3})",
        _DIGIT,
        _IP_CUE,
        _make_format_check(r"(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}"),
        _has_valid_octets,
        _is_public_address,
        certain=True,
    ),
    EntityType(
        "card",
        r"(?P<span>[0-9](?:[ -]?[0-9]){15,}+)",
        _DIGIT,
        _CARD_CUE,
        _make_format_check(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}", None),
        _make_card_validator(16, 19),
        _has_issuer_prefix,
        certain=True,
    ),
    EntityType(
        "phone",
        r"(?P<span>\+[0-9][ ().0-9-]+[0-9])",
        _DIGIT,
        _PHONE_CUE,
        _make_format_check(r"\+[0-9]{1,3}(?:[ .-]\(?[0-9]{2,4}\)?){3,5}", None),
        lambda span: 8 <= len(_extract_digits(span)) <= 15,
        certain=True,
    ),
    EntityType(
        "card",
        r"\b(?P<span>[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5})\b",
        _DIGIT,
        _CARD_CUE,
        _make_format_check(r"[0-9]+(?:[ -][0-9]+){2,3}", None),
        _make_card_validator(14, 16),
        _has_issuer_prefix,
    ),
    EntityType(
        "phone",
        r"(?<![\w+.-])(?P<span>(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4})\b",
        _DIGIT,
        _PHONE_CUE,
        _make_format_check(
            r"\([0-9]+\) ?[0-9]+[ -][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9 ]+"
        ),
    ),
    EntityType(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR})(?P<span>{_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+)",
        r"at[\])]",
        _EMAIL_CUE,
        _make_format_check(r".*\W[A-Za-z]{2,}"),
        gazetteer=_has_known_tld,
    ),
    EntityType(
        "ip",
        r"(?<![\w:])(?P<span>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        _DIGIT,
        _IP_CUE,
        validator=_is_ipv6,
    ),
    EntityType(
        "ssn",
        r"(?<![\w-])(?P<span>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _DIGIT,
        "ssn|social security",
        validator=_make_format_check(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
    ),
    EntityType(
        "iban",
        r"\b(?P<span>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        _DIGIT,
        "iban|account|bank|transfer",
        validator=_has_valid_iban_checksum,
        gazetteer=lambda span: span.startswith(_IBAN_COUNTRIES),
    ),
    EntityType(
        "address",
        rf"\b(?P<span>[0-9]{{1,5}} (?:{_CAPITALIZED_WORD} ){{1,3}}(?:{_STREET_SUFFIXES}))\b",
        _DIGIT,
        "address|lives?|living|resides?|ship|deliver",
        gazetteer=lambda span: True,
    ),
    EntityType(
        "name",
        rf"\b(?=(?P<span>{_CAPITALIZED_WORD} {_CAPITALIZED_WORD})\b)",
        f"{_CAPITALIZED_WORD} {_CAPITALIZED_WORD}",
        r"(?:mr|mrs|ms|dr|prof|dear|name is|name|signed|herr|frau|mme|señora?)(?=\W*$)",
        _reject_repeated_words,
        gazetteer=_is_known_name,
    ),
)


class CandidateGenerator:
    """Finds candidate spans in text. Create one instance per task, since it compiles all patterns."""

    def __init__(self) -> None:
        self._patterns = [
            re.compile(entity_type.pattern) for entity_type in ENTITY_TYPES
        ]
        self._cues = [
            re.compile(rf"(?i)\b(?:{entity_type.cue})\b")
            for entity_type in ENTITY_TYPES
        ]
        self._hints = {
            entity_type.hint: re.compile(entity_type.hint)
            for entity_type in ENTITY_TYPES
        }

    def candidates(self, text: str) -> Iterator[CandidateSpan]:
        """Yield candidates with all labeler votes, ordered by entity type and then start offset."""
        matched_hints = {
            hint for hint, pattern in self._hints.items() if pattern.search(text)
        }
        for type_index, entity_type in enumerate(ENTITY_TYPES):
            if entity_type.hint in matched_hints:
                for match in self._patterns[type_index].finditer(text):
                    if match["span"]:
                        yield self._label(type_index, text, *match.span("span"))

    def _label(self, type_index: int, text: str, start: int, end: int) -> CandidateSpan:
        entity_type = ENTITY_TYPES[type_index]
        span = text[start:end]
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        labeler_outputs = (
            entity_type.validator(span),
            entity_type.format(span),
            entity_type.gazetteer(span),
            True if self._cues[type_index].search(before) else None,
            False if _COUNTER_CUE.search(before) else None,
        )
        votes = tuple(
            0 if output is None else 1 if output else -1 for output in labeler_outputs
        )
        return CandidateSpan(
            type_index,
            start,
            end,
            entity_type.certain and votes[0] > 0,
            votes,
            before,
            after,
        )
