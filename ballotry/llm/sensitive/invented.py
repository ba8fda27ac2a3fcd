"""Helpers for generating the synthetic text used to train the default models. No real data is included."""

from __future__ import annotations

import random
import re
import string

from ballotry.llm.sensitive.spans import Example, Span

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits

_FUNCTION_WORDS = "the of and to in is for with on at as by a it was that this de la en el que der die und von le les"
_PLACEHOLDERS = {
    "9": string.digits,
    "N": "23456789",
    "A": string.ascii_uppercase,
    "x": HEX,
}


class SyntheticTextGenerator(random.Random):
    """A seeded random generator of words, prose and template-based strings."""

    def pick(self, *options):
        return self.choice(options)

    def string(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def like(self, *templates: str) -> str:
        """Fill in a random template: 9 is any digit, N a digit from 2 to 9, A an uppercase letter, x a hex digit."""
        return re.sub(
            "[9NAx]",
            lambda match: self.choice(_PLACEHOLDERS[match[0]]),
            self.choice(templates),
        )

    def word(self) -> str:
        vowels = self.pick("aeiou", "aeiou", "aeiou", "aeiouéñüó")
        n_syllables = self.pick(1, 1, 2, 2, 2, 3, 3, 4, 5, 8)
        return "".join(
            self.string("bcdfghjklmnprstvwz", 1, 2) + self.choice(vowels)
            for _ in range(n_syllables)
        )

    def prose(self, max_words: int) -> str:
        """Generate up to ``max_words`` words, sometimes with web-style noise: all caps, repetition or symbols."""
        words = [
            (
                self.choice(_FUNCTION_WORDS.split())
                if self.random() < 0.35
                else self.word()
            )
            for _ in range(self.randint(0, max_words))
        ]
        words = [word.capitalize() if self.random() < 0.15 else word for word in words]
        words = [word + self.pick(*[""] * 12, ",", ".", ".\n") for word in words]
        style = self.random()
        if style < 0.08:
            return " ".join(word.upper() + self.pick("", "!", "!!") for word in words)
        if style < 0.16:
            return " ".join(
                word + self.choice("#$%&*~") * self.randint(1, 3) for word in words
            )
        if style > 0.94:
            return (self.word().capitalize() + self.pick(" ", ". ", ", ", "\n")) * len(
                words
            )
        return (" | " if style < 0.2 else " ").join(words)


def build_example(*parts: str | tuple[str, str]) -> Example:
    """Concatenate ``parts`` into an example, labelling each ``(kind, text)`` tuple as a sensitive span."""
    text, spans = "", []
    for part in parts:
        if isinstance(part, tuple):
            kind, part = part
            spans.append(Span(kind, len(text), len(text) + len(part)))
        text += part
    return Example(text, spans)
