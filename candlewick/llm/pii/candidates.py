"""Generate candidate PII spans and extract their format and context features.

The patterns are tuned for recall only: candidates can overlap, and most are not PII.
"""

import re

from candlewick.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# A text must match this prefilter for any rule or candidate pattern to match.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| dot "

_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DOMAIN_LABEL = r"[\w-]{1,63}+"
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_DOT}{_DOMAIN_LABEL})?"
        rf"(?: ?[\[(]at[\])] ?| ?@ ?| at (?={_DOMAIN_LABEL} dot ))"
        rf"{_DOMAIN_LABEL}(?:(?:{_DOT}|\.){_DOMAIN_LABEL}){{1,5}}",
        re.IGNORECASE,
    ),
    "ip": re.compile(
        r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
    ),
    "phone": re.compile(
        r"(?<![\w+])(?=(?:[ ()./+-]{0,2}[0-9]){7})(?:\+[0-9]{1,3}[ ./-]?)?(?:\([0-9]{2,5}\)[ .-]?)?"
        r"[0-9]{2,12}+(?:[ ./-][0-9]{2,8}+){0,4}(?!\w)"
    ),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "birth_date": re.compile(
        r"(?<![0-9])(?:[12][0-9]{3}-[01][0-9]-[0-3][0-9]"
        r"|(?:[0-3]?[0-9][./]){2}[12][0-9]{3})(?![0-9])"
    ),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
    ),
}
# Context keywords that indicate each kind of PII.
CUES = {
    "email": ["email", "mail", "write", "contact", "reply"],
    "ip": ["ip", "ipv6", "address", "client", "host"],
    "card": [
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "national_id": ["ssn", "social", "taxpayer", "passport"],
    "iban": ["iban", "account", "bank", "konto", "compte", "cuenta"],
    "birth_date": [
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ],
    "secret": [
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "bearer",
        "auth",
    ],
}
# Context keywords that indicate non-PII numbers and codes.
NON_PII_CUES = """
    order invoice ticket tracking serial part sku isbn version build commit checksum sha hash total
    population score timestamp published updated""".split()
# Prefixes of common access key formats.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_CUE_KINDS = {word: kind for kind, words in CUES.items() for word in words}
_CUE_KINDS |= dict.fromkeys(NON_PII_CUES, "harmless")
_CONTEXT_WORD = re.compile(r"[^\W_]+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_CHARACTER_RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")


def find_candidates(text: str) -> list[Span]:
    """Return all candidate spans in the text."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS.items()
        for match in pattern.finditer(text)
    ]


def extract_features(text: str, span: Span) -> list[int]:
    """Return a candidate span's features as small nonnegative integers."""
    kind, start, end = span
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    has_valid_checksum = (kind == "card" and luhn_remainder(digits) == 0) or (
        kind == "iban" and iban_remainder(value.replace(" ", "")) == 1
    )
    cues = [
        _CUE_KINDS.get(word) for word in _CONTEXT_WORD.findall(left_context.lower())
    ]
    cues = cues[-_CONTEXT_WORDS:]
    return [
        *(kind == other for other in KINDS),
        len(value),
        len(digits),
        int(digits[:1] or 0),
        len(group_lengths),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        20 * len(_CHARACTER_RUN.findall(value)) // len(value),
        value != value.lower(),
        value != value.upper(),
        *(value.count(char) for char in " -./:([@+"),
        has_valid_checksum,
        value.startswith(KEY_PREFIXES),
        kind in cues,
        "harmless" in cues,
        any(cue not in (None, kind, "harmless") for cue in cues),
        left_context.rstrip("\"' ").endswith(("=", ":")),
        left_context.endswith(("#", "$", ".", "/")) or left_context[-1:].isalnum(),
        text[end : end + 1].isalnum() or text[end + 1 : end + 2].isdigit(),
    ]
