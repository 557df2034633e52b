"""Synthetic test data, including deliberate edge cases."""

import math
import random
import re
import string

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    """Generate random text. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12345 !!! ́",
    "Two Words",
    "two\n\nWORDS ",
    "ÉCOLE İstanbul ΟΔΟΣ é   \x1c \x85 \x00 中文。😀",
    "we're <|endoftext|>it's<|ENDOFTEXT|> done!<|startoftext|>",
    "line one\nline one\n \n \nline one\r\nline one\n",
    "cc by nc cc-BY-nc-sa; xcc by nc, cc by ncé. Not licensed UNDER\tthe_MIT (License)",
    "ab " * 3000,
    "z" * 30_000,
    prose(0, 60_000) + " Apache License, Version 2.0",
]
_URLS = [
    None,
    "",
    "example.com/en/",
    "HTTP://WWW.Example.COM/en/A?x#y",
    "http://a.www.example.com/en/",
    "http://example.com",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://net/es/",
    "x?to=ftp://É.Net/fr/a\nb://com/",
    "http://example.org?://example.com/en/",
    "http://casinos.org/a.exe",
]
_VECTORS = [
    None,
    [None] + [0.5] * 63,
    [math.nan] * 64,
    [-math.inf] * 64,
    [0.0] * 64,
    [900.0] * 64,
]

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 10**12 + index, "text": text, "source": "odd" if index % 2 else None}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        {"item_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ],
    "labels": [
        {"doc_id": None, "quality": 0},
        {"doc_id": 10**12},
        {"doc_id": -1, "quality": 1},
    ],
    "pages": [{"page_id": -index, "url": url} for index, url in enumerate(_URLS, 1)],
    "embeddings": [
        {"vec_id": -10 * index, "embedding": vector}
        for index, vector in enumerate(
            [vector for vector in _VECTORS for _ in range(2)], 1
        )
    ],
}
