"""Quality rules: counts equal to a plain count, and verdicts on clear cases."""

from __future__ import annotations

import base64
import random
import re

import pytest
import zstandard

from tripscope.llm import text_quality


def _plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def _prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("etaoinshrdlucm", k=rnd.randint(2, 8))) for _ in range(n))


def test_counts_and_verdicts(documents):
    rnd = random.Random(2)
    noise = "".join(rnd.choices([chr(c) for c in range(33, 127)] + [" "] * 4, k=9000))
    texts = {
        1: None,
        2: "",
        3: "few words\nfew words\n \n ",
        4: _prose(rnd, 400),
        5: _prose(rnd, 6000),
        6: " ".join(_prose(rnd, 9) + " the same long phrase in every row" for _ in range(3)) * 9,
        7: noise,
        8: _prose(rnd, 1500) + " " + " ".join(f"{i % 7} x{i % 3}" for i in range(9000)),
        9: "é\xa0b # ** \x85" * 3 + "\na a a a a\n" * 2,
        10: _prose(rnd, 55),
    }
    rows = [*texts.items(), (4, texts[4]), (None, "no id")]
    found = text_quality.text_quality(documents(rows).withColumnRenamed("lang", "kept")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            want = _plain_counts(texts[r.doc_id] or "") if len(texts[r.doc_id] or "") < 20_000 else None
            assert want is None or tuple(r)[1:6] == want, r.doc_id
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert {r.doc_id for r in found if r.kept} == {4, 5, 10}
    assert not next(r for r in found if r.doc_id == 7).base_failed


def _like_prose(text: str) -> bool:
    return text_quality.compresses_like_prose(text.encode(), zstandard.ZstdCompressor(level=text_quality.LEVEL))


@pytest.mark.parametrize("size", [1_000, 1_500, 4_000, 6_000, 9_000, 40_000, 200_000])
def test_encoded_data_is_no_prose(size):
    """Texts that are wholly or half Base64 of random bytes, made up for the test."""
    rnd = random.Random(size)
    encoded = base64.encodebytes(rnd.randbytes(size)).decode()
    prose = _prose(rnd, size // 3)
    assert _like_prose(prose[:size])
    assert not _like_prose(encoded[:size])
    if size >= 4_000:
        assert not _like_prose(prose[: size // 2] + "\n" + encoded[: size // 2])
        assert not _like_prose(encoded[: size // 2] + prose[: size // 2])


def test_repeats_anywhere_are_found():
    rnd = random.Random(5)
    line = _prose(rnd, 9) + "\n"
    for prose in (_prose(rnd, 2000) for _ in range(5)):
        assert not _like_prose(prose[:5000] + (line * 99)[:2500])
        assert not _like_prose(prose[:2500] + (line * 99)[:2500] + prose[2500:5000])
        # A paragraph too long to repeat within a small chunk.
        assert not _like_prose(prose[:10_000] + (prose[:900] + "\n") * 9)


def test_empty_table(documents):
    assert text_quality.text_quality(documents([])).count() == 0
