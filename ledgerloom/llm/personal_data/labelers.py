"""PII type definitions, candidate span extraction, and three labelers for weak supervision.

The regex labeler validates a span's format, the gazetteer labeler checks it against lookup lists,
and the context labeler checks the preceding words. All patterns match within a single line and
avoid excessive backtracking.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

YES, ABSTAIN, NO = 1, 0, -1
LABELERS = ("regex", "gazetteer", "context")

# Common top-level domains.
TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov info io eu uk us ca de fr es it nl".split()
)
# Prefixes of loopback, private and other non-public IP addresses.
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.", "fe80:")
# Issuer prefixes of the major card networks.
CARD_ISSUERS = (
    "30",
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
# Widely used international dialling codes.
DIALLING_CODES = tuple(
    "+1 +7 +31 +33 +34 +39 +41 +44 +49 +52 +55 +61 +81 +86 +91".split()
)
# Access key prefixes used by some public services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_")
# Common given names in English, German, French and Spanish, one line per language.
GIVEN_NAMES = frozenset(
    """James John Robert Michael William David Mary Patricia Jennifer Linda Elizabeth Sarah Emma
    Hans Peter Klaus Wolfgang Thomas Ursula Monika Sabine
    Jean Pierre Michel Philippe Marie Nathalie Isabelle Sylvie
    Antonio Manuel Francisco Juan Carlos Maria Carmen Laura""".split()
)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Keywords indicating that the following number or code is unlikely to be PII.
NEGATIVE_CUES = frozenset(
    "version release build section order invoice isbn serial sha commit".split()
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


@dataclass(frozen=True)
class PiiType:
    """Detection patterns and labeling rules for one PII type.

    Attributes:
        hint: Fast prefilter regex that matches every line containing a candidate.
        strict: Regex capturing the standard format in group 1. Matches that pass ``is_valid``
            are marked as certain.
        loose: Regex capturing alternative formats in group 1.
        is_valid: The regex labeler's check; returns None to abstain.
        is_listed: The gazetteer labeler's check; returns None to abstain.
        cues: Space-separated context keywords that indicate this type.
    """

    hint: str
    strict: str | None
    loose: str
    is_valid: Callable[[str], bool | None]
    is_listed: Callable[[str], bool | None]
    cues: str


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _passes_luhn(digits: str) -> bool:
    values = [
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _is_ip_address(span: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in span.split(".")]
    return ":" in span or all(len(octet) == 3 and octet <= "255" for octet in octets)


KINDS = {
    "email": PiiType(
        hint=r"@|[\[(]at[\])]",
        # The second alternative consumes a non-address run in one step to avoid rescanning it.
        strict=r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        loose=rf"(?<![\w.+-])([\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++)",
        is_valid=lambda span: True,
        is_listed=lambda span: re.split(r"\W", span)[-1].lower() in TOP_LEVEL_DOMAINS
        or None,
        cues="email mail mailto contact write courriel correo",
    ),
    "ip": PiiType(
        hint=r"[0-9]\.[0-9]+\.[0-9]|:[0-9a-f]+:",
        strict=r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        loose=r"(?<![\w:])([0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7})(?![\w:])",
        is_valid=_is_ip_address,
        is_listed=lambda span: False if span.startswith(LOCAL_NETWORKS) else None,
        cues="ip address host server client",
    ),
    "card": PiiType(
        hint=r"[0-9](?:[ .-]?[0-9]){12}",
        strict=r"([0-9](?:[ -]?[0-9]){12,}+)",
        loose=r"(?<![0-9.])([0-9]{14,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])",
        is_valid=lambda span: 14 <= len(_digits(span)) <= 19
        and _passes_luhn(_digits(span)),
        is_listed=lambda span: span.startswith(CARD_ISSUERS)
        and len(_digits(span)) <= 19,
        cues="card visa mastercard amex credit debit karte carte tarjeta",
    ),
    "phone": PiiType(
        hint=r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        strict=r"(\+[0-9][ ().0-9-]+[0-9])",
        loose=r"(?<![\w.+-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
        is_valid=lambda span: 10 <= len(_digits(span)) <= 15,
        is_listed=lambda span: span.startswith(DIALLING_CODES)
        and len(span) > 8
        or None,
        cues="phone tel telephone call mobile fax telefon téléphone teléfono",
    ),
    "national_id": PiiType(
        hint=r"[0-9]-[0-9]{2}-[0-9]{4}",
        strict=None,
        loose=r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        is_valid=lambda span: not re.search("^(000|666|9)|-00-|0000$", span),
        is_listed=lambda span: None,
        cues="ssn social security taxpayer",
    ),
    "secret": PiiType(
        hint=rf"[0-9][A-Za-z_]|[A-Za-z_][0-9]|{'|'.join(KEY_PREFIXES)}",
        strict=None,
        loose=rf"(?a)\b((?={'|'.join(KEY_PREFIXES)}|[^\W\d]++\d|\d++[A-Za-z])\w{{16,}}+)",
        is_valid=lambda span: span.isupper() or len(re.findall("[0-9]+", span)) > 2,
        is_listed=lambda span: span.startswith(KEY_PREFIXES) or None,
        cues="password passwd pwd secret token key bearer",
    ),
    "name": PiiType(
        hint=rf"[A-Z][a-z]+ [A-Z][a-z]|{_TITLE_PATTERN}",
        strict=None,
        loose=rf"\b(?=((?:{_TITLE_PATTERN}(?:[A-Z][a-z]++ )?|[A-Z][a-z]++ )[A-Z][a-z]++)\b)",
        is_valid=lambda span: bool(re.match(_TITLE_PATTERN, span)) or None,
        is_listed=lambda span: (
            None if re.match(_TITLE_PATTERN, span) else span.split()[0] in GIVEN_NAMES
        ),
        cues="name dear signed author patient",
    ),
}


def candidates(name: str, line: str) -> Iterator[dict]:
    """Yield a line's candidate spans for one PII type, with their ``votes`` and ``features``."""
    pii_type, certainty_by_span = KINDS[name], {}
    is_covered = bytearray(len(line))
    for pattern in filter(None, (pii_type.strict, pii_type.loose)):
        for match in re.finditer(pattern, line):
            start, end = match.span(1)
            if start >= 0 and not is_covered[start]:
                is_certain = pattern == pii_type.strict and pii_type.is_valid(match[1])
                certainty_by_span.setdefault((start, end), is_certain)
                if is_certain:
                    is_covered[start:end] = b"\1" * (end - start)
    for (start, end), is_certain in certainty_by_span.items():
        span = line[start:end]
        preceding_text = line[max(0, start - _CONTEXT_CHARS) : start]
        context = re.findall(r"[^\W\d_]+", preceding_text.lower())[-_CONTEXT_WORDS:]
        labels = (
            pii_type.is_valid(span),
            pii_type.is_listed(span),
            _vote_from_context(pii_type, context),
        )
        votes = [{True: YES, None: ABSTAIN, False: NO}[label] for label in labels]
        yield {
            "kind": name,
            "start": start,
            "end": end,
            "is_certain": is_certain,
            "votes": votes,
            "features": _extract_features(name, span, context, votes),
        }


def _vote_from_context(pii_type: PiiType, context: list[str]) -> bool | None:
    """Vote based on the nearest positive or negative cue, or abstain if there is none."""
    for word in reversed(context):
        if word in NEGATIVE_CUES or word in pii_type.cues.split():
            return word not in NEGATIVE_CUES
    return None


def _extract_features(
    name: str, span: str, context: list[str], votes: list[int]
) -> list[str]:
    """Build classifier features from the votes, plus shape and context the labelers don't cover."""
    shape = re.sub("[0-9]+", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", span)))
    features = [
        "",
        f"shape {shape[:12]}",
        f"size {len(span).bit_length()}",
        f"head {span[:4]}",
    ]
    return [
        *(
            f"{name} {feature}"
            for feature in [*features, *(f"after {word}" for word in context[-1:])]
        ),
        *(
            f"{labeler} {vote}"
            for labeler, vote in zip(LABELERS, votes)
            if vote != ABSTAIN
        ),
    ]
