"""Character class frequencies for text in any Unicode script."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np


class CharacterRates(NamedTuple):
    """The fraction of a text's code points in each character class."""

    small: float
    capital: float
    digit: float
    space: float
    exclamation: float
    punctuation: float
    symbol: float


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if character in "!?":
        return "exclamation"
    if category[0] in "LM":
        return "capital" if category == "Lu" else "small"
    if category[0] == "N":
        return "digit"
    # Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
    return (
        "punctuation"
        if category[0] == "P" and character not in "#%&*@\\_{}"
        else "symbol"
    )


# Higher code points, which are mostly emoji, are clipped to the last entry.
CHAR_CLASS_LOOKUP = np.array(
    [CharacterRates._fields.index(_classify_character(chr(c))) for c in range(2**16)],
    "u1",
)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def compute_character_rates(code_points: np.ndarray) -> CharacterRates:
    counts = np.bincount(
        CHAR_CLASS_LOOKUP.take(code_points, mode="clip"),
        minlength=len(CharacterRates._fields),
    )
    return CharacterRates(*(counts / max(len(code_points), 1)).tolist())
