"""Synthetic training examples with random PII in common formats and hard negatives that resemble it."""

from __future__ import annotations

from ballotry.llm.sensitive.invented import SyntheticTextGenerator, build_example
from ballotry.llm.sensitive.personal_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    iban_remainder,
    passes_luhn,
)
from ballotry.llm.sensitive.spans import Example

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DATE_TEMPLATES = ("1999-09-19", "19/09/1999", "09/19/2009", "19.09.2019", "2019-10-09")
_PHONE_TEMPLATES = (
    "(N99) N99-9999",
    "N99-N99-9999",
    "N99.N99.9999",
    "+1 (999) N99-9999",
    "+N9 99 9999 9999",
    "0N9 9999 9999",
    "0N 99 99 99 99",
    "0N99/9999999",
)
# Templates for non-PII numbers, keyed by context keyword category.
_HARD_NEGATIVE_TEMPLATES = {
    "paperwork": (
        "N" + "9" * 15,
        "N99999999",
        "N999999999",
        "999-9999999-9999999",
        "978-9-99-999999-9",
        "N99-9999",
    ),
    "software": (
        "9.9.9.9",
        "19.9.N99.99",
        "9.9.99",
        "1999999999",
        "1999999999999",
        "19:09:09",
    ),
    "amount": (
        "N 999 999",
        "N9.999.999",
        "N.999.999.999",
        "N99999999",
        "9.99999999",
        "N9 99 99 9 999 99 9 99",
    ),
    "event": (*_DATE_TEMPLATES, "1999-2009", "2019-09-19 19:09:09"),
}


def generate_pii_examples(count: int, seed: int) -> list[Example]:
    """Generate ``count`` short texts, about half of which contain PII."""
    inventor = SyntheticTextGenerator(seed)
    examples = []
    for _ in range(count):
        snippets = [
            inventor.pick(_generate_pii_parts, _generate_non_pii_parts)(inventor)
            for _ in range(inventor.pick(1, 1, 1, 2))
        ]
        parts = []
        for snippet in snippets:
            parts += [
                inventor.prose(6),
                " ",
                *snippet,
                inventor.pick(" ", " ", ". ", ", "),
            ]
        examples.append(build_example(*parts, inventor.prose(4)))
    return examples


def _generate_context_keyword(inventor: SyntheticTextGenerator, category: str) -> str:
    keyword = inventor.choice(CONTEXT_KEYWORDS[category].split())
    separator = inventor.pick(
        " ", " ", ": ", " is ", " number ", " no. ", " on ", " me at ", " ending "
    )
    return inventor.pick(keyword, keyword.capitalize(), keyword.upper()) + separator


def _generate_pii_parts(inventor: SyntheticTextGenerator) -> list:
    """Generate a labelled PII value. A context keyword is required for ambiguous formats and optional otherwise."""
    kind = inventor.choice(KINDS)
    keyword = _generate_context_keyword(inventor, kind)
    ambiguous_templates = {
        "phone": ("N999999999", "N99-9999", "N99 N99 9999"),
        "national_id": ("N99999999",),
        "birth_date": _DATE_TEMPLATES,
    }
    if kind == "birth_date" or (
        kind in ambiguous_templates and inventor.random() < 0.3
    ):
        return [keyword, (kind, inventor.like(*ambiguous_templates[kind]))]
    return [
        inventor.pick("", keyword),
        (kind, _generate_distinctive_value(inventor, kind)),
    ]


def _generate_distinctive_value(inventor: SyntheticTextGenerator, kind: str) -> str:
    pick, render = inventor.pick, inventor.like
    match kind:
        case "email":
            at, dot = pick(
                ("@", "."),
                (" at ", " dot "),
                (" [at] ", " [dot] "),
                ("(at)", "."),
                ("[AT]", "[DOT]"),
            )
            username = inventor.string(_LETTERS, 2, 9) + pick(
                "", render(".99"), "." + inventor.string(_LETTERS, 3, 8)
            )
            return (
                username
                + at
                + dot.join(
                    [*pick([], [render("mail9")]), "example", pick("com", "org", "net")]
                )
            )
        case "ip":
            ipv4 = pick(".", ".", "[.]").join(
                str(inventor.randint(low, 254)) for low in (20, 0, 0, 1)
            )
            return pick(
                ipv4,
                ipv4,
                render("2001:db8:xxxx:xxxx:xxx:xxxx:xx:xxxx", "2001:db8::xxxx:xxx"),
            )
        case "card":
            digits = inventor.string("0123456789", 15)
            # Include invalid check digits: card and account numbers are often mistyped but are still PII.
            digits += pick(
                render("9"),
                next(
                    check_digit
                    for check_digit in "0123456789"
                    if passes_luhn(digits + check_digit)
                ),
            )
            return pick("", "", " ", "-", ".").join(
                digits[start : start + 4] for start in range(0, 16, 4)
            )
        case "phone":
            return render(*_PHONE_TEMPLATES)
        case "national_id":
            return render("999-99-9999", "999-99-9999", "999 99 9999")
        case "iban":
            country, account = pick(
                ("DE", render("9" * 18)),
                ("GB", render("AAAA" + "9" * 14)),
                ("ES", render("9" * 20)),
            )
            iban = (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
            return pick("", " ").join(
                iban[start : start + 4] for start in range(0, len(iban), 4)
            )
        case _:
            return f"{render('N', 'N9', 'N999')} {inventor.word().capitalize()} {pick('Street', 'St', 'Road', 'Avenue')}"


def _generate_non_pii_parts(inventor: SyntheticTextGenerator) -> list:
    if inventor.random() < 0.15:
        site_mention = f"{inventor.word()} at {inventor.string(_LETTERS, 3, 9)}.{inventor.pick('com', 'org', 'The', 'py')}"
        return [
            inventor.pick(
                site_mention,
                site_mention,
                inventor.like(
                    "AA99AAAA9999", "AA999999999999", "lib@9.9.9", "noon at 9.99"
                ),
            )
        ]
    category = inventor.choice(list(_HARD_NEGATIVE_TEMPLATES))
    value = inventor.like(*_HARD_NEGATIVE_TEMPLATES[category])
    needs_keyword = len(value) == 16 or inventor.random() < 0.6
    return [
        _generate_context_keyword(inventor, category) if needs_keyword else "",
        value,
    ]
