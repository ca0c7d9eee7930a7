"""Plain-Python statements of what the jobs compute, used as test oracles.

They favour obviousness over speed and read the parquet tables with pandas.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd

LETTERS = re.compile(r"^[^\W\d_]+$")


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def java_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def slot(s: str, n: int) -> int:
    return java_hash(s) % n


def java_ws_strip(s: str) -> str:
    return s.strip(" \t\n\x0b\f\r")


def java_ws_rstrip(s: str) -> str:
    return s.rstrip(" \t\n\x0b\f\r")


def stop_list(root: str) -> set[str]:
    words = {java_ws_strip(w).lower() for w in table(root, "stopwords")["word"]}
    words.discard("")
    return words


def lemma_map(root: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for form, lemma in table(root, "lemmas")[["form", "lemma"]].itertuples(index=False):
        if form not in out or lemma < out[form]:
            out[form] = lemma
    return out


def is_letters(token: str) -> bool:
    return bool(token) and all(ch.isalpha() for ch in token)


def clean_tokens(text: str, stops: set[str], lemmas: dict[str, str] | None) -> list[str]:
    out = []
    for tok in text.split(" "):
        if is_letters(tok) and len(tok) > 2 and tok.lower() not in stops:
            low = tok.lower()
            out.append(lemmas.get(low, low) if lemmas is not None else low)
    return out


def hashed_counts(tokens: list[str], n: int = 1 << 20) -> dict[int, float]:
    counts: dict[int, float] = defaultdict(float)
    for tok in tokens:
        counts[slot(tok, n)] += 1.0
    return dict(counts)


def idf(train_counts: list[dict[int, float]]) -> dict[int, float]:
    n_docs = len(train_counts)
    df = Counter(s for c in train_counts for s in c)
    return {s: math.log((n_docs + 1) / (d + 1)) for s, d in df.items()}


def naive_bayes(train: list[tuple[str, dict[int, float]]], dim: int, smoothing: float = 1.0):
    classes = sorted({label for label, _ in train})
    n_docs = Counter(label for label, _ in train)
    sums: dict[str, dict[int, float]] = {c: defaultdict(float) for c in classes}
    for label, feats in train:
        for s, v in feats.items():
            sums[label][s] += v
    total = len(train)
    prior = {c: math.log((n_docs[c] + smoothing) / (total + len(classes) * smoothing)) for c in classes}
    denom = {c: math.log(sum(sums[c].values()) + dim * smoothing) for c in classes}

    def predict(feats: dict[int, float]) -> str:
        best = None
        for c in classes:
            score = prior[c] + sum(v * (math.log(sums[c].get(s, 0.0) + smoothing) - denom[c])
                                   for s, v in feats.items())
            if best is None or score > best[0] + 1e-9 * max(1.0, abs(score)):
                best = (score, c)
        return best[1]
    return predict


def first_deliveries(posts: pd.DataFrame) -> pd.DataFrame:
    ordered = posts.sort_values(["post_id", "received_at"], kind="stable")
    return ordered.drop_duplicates("post_id", keep="first")


def hashtags(text) -> list[str]:
    if text is None:
        return []
    return [p for p in text.split(" ") if p.startswith("#")]


def window_counts(rows: list[tuple[int, str]], size_s: int, slide_s: int = 2) -> Counter:
    """rows: (event time in microseconds, tag) -> Counter[(window start micros, tag)]."""
    out: Counter = Counter()
    step = slide_s * 1_000_000
    for t, tag in rows:
        pane = (t // step) * step
        for i in range(size_s // slide_s):
            out[(pane - i * step, tag)] += 1
    return out


def rank_windows(counts: Counter, k: int = 10) -> dict[tuple[int, int], tuple[str, int, int]]:
    by_window: dict[int, list[tuple[str, int]]] = defaultdict(list)
    for (start, tag), n in counts.items():
        by_window[start].append((tag, n))
    out = {}
    for start, items in by_window.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        for r, (tag, n) in enumerate(items[:k], 1):
            out[(start, r)] = (tag, n, len(items))
    return out


def micros(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return ts.value // 1000
