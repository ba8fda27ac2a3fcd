"""Synthetic config, code and prose examples with random credentials in common formats and hard negatives."""

from __future__ import annotations

import string

from ballotry.llm.sensitive.invented import (
    ALPHANUMERIC,
    HEX,
    SyntheticTextGenerator,
    build_example,
)
from ballotry.llm.sensitive.secret_tagger import FILE_KINDS
from ballotry.llm.sensitive.spans import Example

_BASE64 = ALPHANUMERIC + "+/"
_URL_SAFE = ALPHANUMERIC + "_-"
# Token prefixes used by well-known public services.
_PREFIXES = (
    "ghp_ gho_ ghs_ glpat- xoxb- xoxp- sk- sk_live_ rk_live_ AIza npm_ pypi- hf_"
)
_SECRET_NAMES = (
    "password passwd pwd passphrase db_password secret client_secret secret_key token access_token auth_token "
    "api_key apikey private_key access_key credentials"
)
_NON_SECRET_NAMES = (
    "name user host title version timeout path region mode color license id request_id commit checksum sha256 "
    "etag uuid integrity digest build"
)
_PLACEHOLDER_VALUES = "None null true required <your-key-here> ${SECRET} os.environ['KEY'] ******** TODO".split()


def generate_secret_examples(
    count: int, seed: int
) -> tuple[list[Example], list[str | None]]:
    """Generate ``count`` labelled examples and a source file path (or ``None``) for each."""
    inventor = SyntheticTextGenerator(seed)
    examples, paths = [], []
    for _ in range(count):
        if inventor.random() < 0.1:
            # The model needs long negative examples to learn that a run of ordinary words is not a secret.
            parts = [inventor.prose(150)]
            extensions = (".md", ".txt")
        elif inventor.random() < 0.5:
            parts = [inventor.prose(8), " ", *_generate_statement(inventor)]
            parts += [inventor.pick(" ", " ", ". ", "\n"), inventor.prose(8)]
            extensions = (".md", ".txt")
        elif inventor.random() < 0.1:
            parts = [
                f"{inventor.word()} {_generate_digest(inventor)}\n" for _ in range(3)
            ]
            extensions = FILE_KINDS[2]
        else:
            parts = [
                part
                for _ in range(inventor.randint(1, 3))
                for part in (*_generate_statement(inventor), "\n")
            ]
            extensions = FILE_KINDS[0] + FILE_KINDS[1]
        examples.append(build_example(*parts))
        paths.append(inventor.pick(None, inventor.word() + inventor.choice(extensions)))
    return examples, paths


def _generate_statement(inventor: SyntheticTextGenerator) -> list:
    pick, word = inventor.pick, inventor.word
    secret = (
        "secret",
        pick(
            _generate_password,
            _generate_password,
            _generate_random_key,
            _generate_random_key,
            _generate_prefixed_key,
        )(inventor),
    )
    secret_name, non_secret_name = (
        inventor.choice(names.split()) for names in (_SECRET_NAMES, _NON_SECRET_NAMES)
    )
    variant = inventor.randrange(20)
    if variant < 5:
        return _generate_assignment(inventor, secret_name, secret)
    if variant < 9:
        return _generate_assignment(
            inventor,
            pick(non_secret_name, non_secret_name, word()),
            _generate_non_secret(inventor),
        )
    if variant < 10:
        return _generate_assignment(
            inventor, secret_name, inventor.choice(_PLACEHOLDER_VALUES)
        )
    if variant < 12:
        return [("secret", _generate_prefixed_key(inventor))]
    if variant < 13:
        key = pick(_generate_random_key, _generate_prefixed_key)(inventor)
        return [
            pick(
                "Authorization: Bearer ", "Authorization: Basic ", "Bearer ", "--token "
            ),
            ("secret", key),
        ]
    if variant < 14:
        scheme = pick("postgres", "mysql", "mongodb", "redis", "amqp", "https")
        return [
            f"{scheme}://{word()}:",
            ("secret", _generate_password(inventor)),
            f"@{word()}.example.org/{word()}",
        ]
    if variant < 16:
        context = f"{pick('the', 'my', 'your', 'The')} {pick('password', 'passphrase', 'token', 'secret', 'API key')} "
        return [
            context,
            pick("is ", "is ", "was ", ""),
            pick(secret, pick(word(), "required", "wrong", "too short")),
        ]
    if variant < 17:
        label = pick(
            "PRIVATE KEY", "RSA PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY"
        )
        body = "\n".join(
            inventor.string(_BASE64, 63) + "A" for _ in range(inventor.randint(1, 4))
        )
        return [
            f"-----BEGIN {label}-----\n",
            ("secret", body),
            f"\n-----END {label}-----",
        ]
    return [pick("", "", f"{non_secret_name} "), _generate_non_secret(inventor)]


def _generate_assignment(
    inventor: SyntheticTextGenerator, name: str, value: str | tuple[str, str]
) -> list:
    name = inventor.pick("", "", f"{inventor.word()}_") + name
    name = inventor.pick(
        name, name, name.upper(), name.title().replace("_", ""), name.replace("_", "-")
    )
    template = inventor.pick(
        "{}=|",
        "{}: |",
        "{} = |",
        '{} = "|"',
        "{} = '|'",
        '"{}": "|",',
        'export {}="|"',
        "{}('|');",
    )
    prefix, suffix = template.format(name).split("|")
    return [prefix, value, suffix]


def _generate_password(inventor: SyntheticTextGenerator) -> str:
    pick, word = inventor.pick, inventor.word
    return pick(
        pick(word(), word().capitalize())
        + inventor.string(string.digits, 1, 4)
        + pick("", "", "!", "#", "$"),
        f"{word().capitalize()}{inventor.randrange(10)}{word()}{inventor.choice('_-&!')}{inventor.randrange(100)}",
        inventor.string(ALPHANUMERIC + "!#$%&*", 9, 19) + inventor.like("9"),
    )


def _generate_random_key(inventor: SyntheticTextGenerator) -> str:
    body = inventor.string(
        inventor.pick(HEX, HEX.upper(), ALPHANUMERIC, ALPHANUMERIC, _BASE64, _URL_SAFE),
        18,
        48,
    )
    return inventor.like("9", "A") + body + inventor.like("9")


def _generate_prefixed_key(inventor: SyntheticTextGenerator) -> str:
    variant = inventor.randrange(6)
    if variant == 0:
        return (
            inventor.pick("AKIA", "ASIA")
            + inventor.string(string.ascii_uppercase + "234567", 15)
            + "7"
        )
    if variant == 1:
        return ".".join(
            prefix + inventor.string(_URL_SAFE, 20, 60)
            for prefix in ("eyJ", "eyJ", "S")
        )
    return inventor.choice(_PREFIXES.split()) + inventor.string(ALPHANUMERIC, 20, 48)


def _generate_digest(inventor: SyntheticTextGenerator) -> str:
    return inventor.pick(
        inventor.string(HEX, inventor.pick(7, 32, 40, 64)),
        f"sha512-{inventor.string(_BASE64, 42)}==",
    )


def _generate_non_secret(inventor: SyntheticTextGenerator) -> str:
    pick = inventor.pick
    word = inventor.word
    like = inventor.like
    generators = (
        word,
        lambda: _generate_digest(inventor),
        lambda: like(
            "xxxxxxxx-xxxx-4xxx-8xxx-xxxxxxxxxxxx",
            "#xxxxxx",
            "AA-9999",
            "AAA99",
            "AA-AA 9.9",
        ),
        lambda: like(
            "9",
            "999",
            "9.99.9",
            "v9.9",
            "N9.199.9.99",
            "2099-09-19T19:09:09Z",
            "+9 (999) 999-9999",
        ),
        lambda: inventor.string(string.digits, 4, 20)
        + pick("", "", "!", "!!", "%", "***", "##"),
        lambda: pick("_", "-", "/", ".").join(word() for _ in range(3)),
        lambda: word()
        + "".join(word().capitalize() for _ in range(inventor.randint(1, 4)))
        + pick("", "", "2", "64"),
        lambda: f"{word()}.{inventor.randrange(100)}@{word()}{inventor.randrange(10)}.example.com",
        lambda: f"https://{word()}.example.com/{word()}/{inventor.string(ALPHANUMERIC, 4, 11)}",
    )
    return inventor.choice(generators)()
