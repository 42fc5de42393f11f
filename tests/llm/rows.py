"""Small documents made up for the tests, with everything odd that a corpus can hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, node int"
WORDS = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu", "ka") for b in ("n", "ro", "del", "st", "", "vi", "x")]


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(words)]


def documents() -> list[tuple]:
    """Near copies (10, 11), equal texts but for white space (20-22), a repeated row (30), null and empty texts, null
    columns, a long text, special tokens and characters beyond ASCII. The last three columns share names with results.
    """
    base = prose(1, 120)
    changed = [*base[:60], "other", *base[61:]]
    texts = {
        10: " ".join(base), 11: " ".join(changed), 20: "Same words  here\nand there", 21: "Same words here and there", 22: "Same\twords here and there",
        30: " ".join(prose(2, 40)), 40: None, 41: "", 42: " \n ", 43: "1234 5678 !!", 50: " ".join(prose(3, 30_000)), 51: "a<|endoftext|> b",
        52: "Größe, été 日本語 🙂 it's 'tis", 53: "x" * 9000, 54: "All Rights -- reserved. cc-by (CC BY)",
    }
    rows = [(k, t, "en", f"s{k % 3}", None, "x", "y", 1) for k, t in texts.items()]
    return [*rows, rows[5], (60, "no source", None, None, None, None, None, None)]
