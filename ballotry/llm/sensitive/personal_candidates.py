"""PII candidate patterns, and the format and context features used to classify their matches."""

from __future__ import annotations

import re

from ballotry.llm.sensitive.spans import Rule, Span

_AT = r" ?[\[(]at[\])] ?| at |@"
_DOT = r" ?[\[(]dot[\])] ?| dot |\."
_STREET = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way"
# Intentionally permissive: the patterns overlap, and most matches are false positives.
CANDIDATE_RULES = (
    Rule(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}(?:{_AT})[\w-]{{1,63}}(?:(?:{_DOT})[\w-]{{1,63}}){{1,8}}",
        rf"(?i:(?:{_AT})[\w-]+(?:{_DOT})[\w-])",
    ),
    Rule(
        "ip",
        r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)",
        r"\d(?:\.|\[\.\])\d+[.\[]",
    ),
    Rule(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        r":[0-9a-fA-F]*:",
    ),
    Rule("card", r"(?<!\d)\d(?:[ .-]?\d){12,18}(?!\d)", r"\d(?:[ .-]?\d){12}"),
    Rule(
        "phone",
        r"(?<![\w+])[+(]?\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)",
        r"\d(?:[ ()./-]{0,2}\d){6}",
    ),
    Rule(
        "national_id",
        r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])",
        r"\d{3}[ -]?\d\d[ -]?\d{4}",
    ),
    Rule(
        "iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b", r"[A-Z]{2}\d\d"
    ),
    Rule(
        "birth_date",
        r"(?<![\d./-])\d{1,4}[./-]\d\d?[./-]\d{2,4}(?![./-]?\d)",
        r"\d[./-]\d\d?[./-]\d\d",
    ),
    Rule(
        "address",
        rf"\b\d{{1,5}}(?: [A-Z]\S{{1,30}}){{1,3}} (?:{_STREET})\b",
        rf"\d(?: [A-Z]\S+)+ (?:{_STREET})\b",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in CANDIDATE_RULES))

# Context keywords for each PII kind, followed by keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email mail e-mail contact write reach",
    "ip": "ip client host login visitor connected",
    "card": "card visa mastercard amex credit debit account",
    "phone": "phone tel telephone call mobile cell fax dial",
    "national_id": "ssn social security taxpayer",
    "iban": "iban bank transfer",
    "birth_date": "born birth birthday dob",
    "address": "lives live home address resides",
    "paperwork": "order invoice tracking isbn serial ticket ref sku part item id",
    "software": "version release build firmware section timestamp",
    "amount": "total price population revenue distance views score",
    "event": "published updated released meeting deadline posted",
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_CONTEXT_CHARS = 40
_MAX_FEATURE_VALUE = 31


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(text: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    chars = re.sub("[^A-Z0-9]", "", text)
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4]) or 0) % 97


def extract_candidate_features(text: str, span: Span) -> list[int]:
    """Encode a candidate's format and surrounding context as small integer features."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    digit_groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(digit_groups)
    words_before, words_after = (
        re.findall(r"[\w-]+", context.lower()) for context in (before, after)
    )
    features = [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(set(digits)),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        max(map(len, digit_groups)),
        min(map(len, digit_groups)),
        int(digits[:1] or 0),
        *(value.count(char) for char in " .-/:(+@["),
        "dot" in value.lower(),
        passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        all(int(group or 0) <= 255 for group in digit_groups),
        bool(re.search(r"\d[ .,:/)-]{0,2}$", before)),
        bool(re.match(r"[ .,:/(-]{0,2}\d", after)),
        before.endswith(("#", "$", "€", "v", "/", "=")),
    ]
    for keywords in _CONTEXT_KEYWORD_SETS:
        # Keywords closer to the candidate score higher.
        features.append(
            max(
                (
                    5 - n
                    for n, word in enumerate(words_before[:-5:-1])
                    if word in keywords
                ),
                default=0,
            )
        )
        features.append(not keywords.isdisjoint(words_after[:2]))
    return [min(int(feature), _MAX_FEATURE_VALUE) for feature in features]
