"""Random keys of every make are found, words are not, and windows are counted right."""

from __future__ import annotations

import random
import string
from collections import Counter
from math import log2

import pytest

from cambista.llm import secret_scan as S


@pytest.mark.parametrize("signs", [string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
                                   string.ascii_letters + string.digits, "0123456789ABCDEF"])
@pytest.mark.parametrize("length", [20, 32, 40])
def test_random_keys_are_found(signs, length):
    draw = random.Random(length)
    keys = ["".join(draw.choices(signs, k=length)) for _ in range(1000)]  # made up for the test
    assert sum(map(S.looks_random, keys)) >= 950


def test_words_and_names_are_not():
    for text in ["getElementByIdentifier", "src/main/resources/application", "internationalisation2024", "MAXIMUM_BUFFER_SIZE_IN_BYTES",
                 "chheitstlichkeitverschlichen", "xxxxxxxxxxxxxxxxxxxxxxxx", "00000000000000000000", "2024-01-05_2024-01-06_report"]:
        assert not S.looks_random(text), text


def test_entropy_is_that_of_the_best_window():
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choices("abcdef12", k=draw.randrange(1, 60)))
        windows = [text[i:i + S.WINDOW] for i in range(max(1, len(text) - S.WINDOW + 1))]
        want = max(-sum(n / len(w) * log2(n / len(w)) for n in Counter(w).values()) for w in windows)
        assert abs(S.window_entropy(text) - want) < 1e-9
