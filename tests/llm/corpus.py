"""Made-up documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, words string, `a b` string"
ENDINGS = [" \n", "", "\t", "  "]


def documents(seed=0):
    """Random texts with copies, near copies, shared passages, repeated lines, odd white space and empty or null values."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(["the", "on", "Re", "é", "ß", "ly", "7", "tion"], k=draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.choice([3, 8, 40, 120]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(30))
    for base in texts[:20]:
        words = base.split()
        words[draw.randrange(len(words))] = "Changed"
        texts += [base, " ".join(words), passage + "\n" + base]
    texts += ["la la " * 40, "one line\n" * 9, "", " \n\t", None, "a", "A", "x\x0by z", "word " * 3000, passage, "<|endoftext|> ** $$", "数 字 中文"]
    rows = [(i, text and text + draw.choice(ENDINGS), draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "ß", None]), 1, 1, "w", "c")
            for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return rows


def odd_rows():
    """Repeated rows, repeated ids with other texts, and rows of nulls."""
    text = "some words that stand here for a test of rows that are odd " * 3
    return [(1, text, "en", "s1", 1, 1, "w", "c")] * 3 + [(1, "other", "en", None, 1, 1, "w", "c"), (None,) * 8, (None, text) + (None,) * 6, (None,) * 8]
