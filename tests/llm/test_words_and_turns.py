"""Token counts, spelling variants and repaired conversations against plain versions."""

import functools
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest

from kestrel.llm.spelling_variants import count_words, near_words, spelling_forms
from kestrel.llm.token_counts import count_tokens
from kestrel.llm.turn_repair import repair_conversations, repair_reports
from tests.llm.corpus import SCHEMA, documents, odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TURNS = "conv_id long, turn long, role string, text string, edit string"


def library_count(name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    draw = random.Random(1)
    parts = ["word", "Été", " ", "  ", "\n", "\t x", "'s", "12", "<|endoftext|>", "<s>", "数字", "-", " ", " a", " b"]
    long = ["".join(draw.choices(parts, k=80_000)), "x" * 70_000 + " y z", "one two " * 20_000, "a  b" * 30_000]
    texts = [text for _, text, *_ in documents()][::4] + long
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    count = library_count(name)
    want = {(i, len((text or "").encode()), count(text or "")) for i, text in enumerate(texts)}
    got = count_tokens(docs, os.path.join(FOLDER, name)).collect()
    assert {tuple(row)[:3] for row in got} == want and len(got) == len(texts)
    assert all(row.over_limit == (row.n_tokens > 1024) for row in got)


def near(a, b):
    """Whether one letter added, dropped or replaced makes ``b`` of ``a``."""
    drops = lambda word: {word[:i] + word[i + 1:] for i in range(len(word))}
    return a in drops(b) or b in drops(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def forms(counts):
    """Brute force over all pairs of words."""
    found = {}
    for word, n in counts.items():
        others = [(-counts[other], other) for other in counts if near(word, other)]
        best = min(others, default=None)
        found[word] = (best[1], -best[0]) if best and -best[0] >= 5 * n else (None, None), len(others)
    roots = {}
    for word in counts:
        root = word
        while found[root][0][0]:
            root = found[root][0][0]
        roots[word] = root
    return {(word, form, roots[word], counts[word], size, n) for word, ((form, n), size) in found.items()}


def test_spelling_forms_match_brute_force(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("aaabé÷", k=draw.choice([6, 6, 7, 7, 8]))) for _ in range(300)} | {"ÀÉÎõüß", "àÉÎõüß", "strasse" * 30, "strasse" * 30 + "n"}
    texts = []
    for word in words:
        n = draw.choice([3, 5, 6, 30, 31, 160, 900])
        texts += [f"{word}, {word.upper() if word.isascii() else word};" * (n // 2), f"(7{word}_short" * (n % 2)]
    draw.shuffle(texts)
    rows = [(i, " ".join(texts[i::40])) for i in range(40)] + [(None, None), (41, "")]
    counts = Counter(re.sub("[A-Z]", lambda x: x[0].lower(), word) for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(word) > 5)
    want = forms({word: n for word, n in counts.items() if n >= 5})
    got = spelling_forms(count_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert sum(row.form is not None for row in got) > 50 and any(row.root not in (row.word, row.form) for row in got)


def test_words_to_compare_are_not_sent_to_every_task(spark, tmp_path):
    """A few words in a small file have many signatures: the driver must not collect them."""
    spark.createDataFrame([("letters", 9), ("leters", 5)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in near.collect()} == {("letters", "leters", 5), ("leters", "letters", 9)}


def test_words_of_a_long_text_are_counted_whole(spark):
    text = "letter " * 400_000 + "b" * 2_000_000 + " another" * 5
    got = count_words(spark.createDataFrame([(text,)], "text string"), least_count=1).collect()
    assert {len(row.word): row.n for row in got} == {6: 400_000, 2_000_000: 1, 7: 5}


def faults(turns):
    """Turns in order with the first fault of each."""
    turns = sorted(((turn is not None, turn or 0, role or " " if role is None else role, " " if text is None else text) for turn, role, text in turns))
    seen, found = set(), []
    for _, turn, role, text in turns:
        words = text.encode().split()
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1][-1:] not in (b".", b"!", b"?") else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def choices(role, text, fault):
    """Edits of a turn: letter, cost and the turn that comes out."""
    yield "D", 3, []
    if fault not in ("blank", "duplicate"):
        extra = int(fault == "truncated")
        yield "K", extra, [(role, text)]
        for other in ("user", "assistant"):
            yield "R", 2 + extra, [(other, text)]


def exhaustive(turns):
    """The best of all edits, with up to two inserted turns in every gap."""
    gaps = [("I" * n, 2 * n, [(role, "") for role in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for edits in itertools.product(gaps, *itertools.chain.from_iterable((list(choices(*turn)), gaps) for turn in turns)):
        cost = sum(x[1] for x in edits)
        if best and cost > best[0]:
            continue
        repaired = [turn for x in edits for turn in x[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in repaired)):
            found = cost, "".join(x[0] for x in edits), repaired
            best = min(best or found, found)
    return best


def plain(turns):
    """The same for long conversations, with strings instead of numbers."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best = {"": (0, "", ()), "a": (0, "", ())}
    for turn in [None, *reversed(turns)]:
        own = dict(best) if turn is None else {}
        if turn:
            for state in ("", "s", "u", "a"):
                for letter, cost, out in choices(*turn):
                    next_state = after.get((state, out[0][0][:1])) if out else state
                    if next_state in best:
                        rest = best[next_state]
                        found = cost + rest[0], letter + rest[1], (out, rest[2])
                        own[state] = min(own.get(state, found), found, key=lambda x: x[:2])
        for _ in range(2):
            for state in ("", "s", "u", "a"):
                role = "assistant" if state == "u" else "user"
                if role[0] in own:
                    rest = own[role[0]]
                    found = 2 + rest[0], "I" + rest[1], ([(role, "")], rest[2])
                    own[state] = min(own.get(state, found), found, key=lambda x: x[:2])
        best = own
    cost, audit, repaired = best[""]
    flat = []
    while repaired:
        flat += repaired[0]
        repaired = repaired[1]
    return cost, audit, flat


def conversation(draw, length):
    """Made-up turns with every kind of fault."""
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", None, "ü."] + [f"t{i}." for i in range(length)]
    roles = draw.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None, ""], ["tool"]])
    return [(draw.choice([None, i, i, i, i + 3]), draw.choice(roles), draw.choice(texts)) for i in range(length)]


def test_repairs_match_plain_versions(spark):
    draw = random.Random(3)
    talks = {i: conversation(draw, i % 3 + 1) for i in range(24)} | {100 + i: conversation(draw, draw.choice([5, 8, 70, 300])) for i in range(30)}
    talks[None] = conversation(draw, 6)
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    steps = repair_conversations(spark.createDataFrame(rows, TURNS))
    got = {row.conv_id: row for row in repair_reports(steps).collect()}
    assert got.keys() == talks.keys()
    for i, turns in talks.items():
        judged = faults(turns)
        cost, audit, repaired = best = plain(judged)
        if len(turns) < 3:
            assert exhaustive(judged) == best
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        numbers = {turn for turn, *_ in turns} - {None}
        counts = Counter(fault for *_, fault in judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
        assert tuple(got[i])[1:] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"], counts["duplicate"],
                                     counts["truncated"], illegal, cost, audit, digest), i


@functools.cache
def steps_by_name():
    return {"tokens": lambda docs: count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json")), "words": lambda docs: spelling_forms(count_words(docs)),
            "turns": lambda docs: repair_reports(repair_conversations(docs.selectExpr("doc_id conv_id", "n_chars turn", "lang role", "text", "source step")))}


@pytest.mark.parametrize("name, count", [("tokens", 7), ("words", 0), ("turns", 2)])
def test_odd_and_empty_tables(spark, name, count):
    rows = spark.createDataFrame(odd_rows(), SCHEMA)
    assert steps_by_name()[name](rows.limit(0)).count() == 0
    assert steps_by_name()[name](rows).count() >= count
