"""Byte-level BPE encoding and decoding of whole texts.

A token sequence is a valid encoding exactly when each two neighbours are one,
so an encoding is known from its last token and the encoding of what stands
before it.  Distinct words form a trie; walking it depth-first (in sorted order)
and keeping the last token of every prefix on the way encodes each shared prefix
once.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kestrel.shipping import ship_by_value

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECES = regex.compile(r"\s*\S+|\s+")
DOUBLE_SPACE = regex.compile(r"\s ")
ROWS = 1000
TRIE_DEPTH = 48  # longer words share no more than this with their neighbours
MOST_KEPT = 300_000  # encoded words, and pieces between spaces, that a task remembers: about 100 MB


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _shared_lengths(words: list[bytes]) -> list[int]:
    """Length of the prefix that each word shares with the one before it, up to ``TRIE_DEPTH``."""
    letters = np.array([b"", *words], f"S{TRIE_DEPTH}").view(np.uint8).reshape(-1, TRIE_DEPTH)
    lengths = np.fromiter(map(len, [b"", *words]), np.int64, len(words) + 1)
    differ = np.ones((len(words), TRIE_DEPTH + 1), bool)
    np.not_equal(letters[1:], letters[:-1], out=differ[:, :-1])
    return np.minimum(differ.argmax(1), np.minimum(lengths[1:], lengths[:-1])).tolist()


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, text: str) -> None:
        content = json.loads(text)
        letters = _byte_letters()
        spell = lambda token: bytes(letters[x] for x in token)
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.ids = {spell(token): i for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: x.encode() for x, i in self.special.items()}
        pairs = [tuple(map(spell, x.split(" ") if isinstance(x, str) else x)) for x in content["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.made = {left + right: (rank, left, right) for (left, right), rank in self.ranks.items()}
        self.known: dict[tuple[bytes, bytes], bool] = {}
        # Only a token that encodes to itself can occur in an encoding.
        whole = [token for token in self.ids if len(token) == 1 or token in self.made and self._holds(*self.made[token])]
        self.packed = {token: struct.pack("<I", self.ids[token]) for token in whole}
        self.longest = max(map(len, whole))

    def _holds(self, before: int, left: bytes, right: bytes) -> bool:
        """Whether no merge of rank under ``before`` crosses the border of two tokens.

        Undo the merges of both, latest first.  If the two parts that then touch
        would merge before the merge just undone, the border does not hold.
        """
        ranks, made, never = self.ranks, self.made, len(self.ranks)
        none = -1, b"", b""
        a, b = made.get(left, none), made.get(right, none)
        while ranks.get((left, right), never) >= before:
            if a is none and b is none:
                return True
            if a[0] > b[0]:
                before, left = a[0], a[2]
                a = made.get(left, none)
            else:  # of equal merges the left one comes first, so one across the border beats the right one
                before, right = b[0] + 1, b[1]
                b = made.get(right, none)
        return False

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Packed token ids of distinct words, each shared prefix encoded once."""
        found, last = {}, [b""]  # last[n]: the last token of the first n bytes
        packed, known, longest, never = self.packed, self.known, self.longest, len(self.ranks)
        if len(known) > MOST_KEPT:
            known.clear()
        words = sorted(words)
        for word, shared in zip(words, _shared_lengths(words)):
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = word[start:end]
                    if token in packed:
                        if not start:
                            break
                        pair = last[start], token
                        fits = known.get(pair)
                        if fits is None:
                            fits = known[pair] = self._holds(never, *pair)
                        if fits:
                            break
                last.append(token)
            tokens, end = [], len(word)
            while end:
                token = last[end]
                tokens.append(packed[token])
                end -= len(token)
            tokens.reverse()
            found[word] = b"".join(tokens)
        return found


class Encoder:
    """Encodes texts to packed 32-bit ids, remembering the pieces between spaces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.words, self.kept = vocabulary, {}, {}
        special = sorted(map(regex.escape, vocabulary.special), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(special) + ")") if special else None

    def _learn(self, pieces: set[str]) -> None:
        simple = {piece: piece.encode() for piece in pieces if piece[1:].isalpha() and piece[0] == " "}
        split = {piece: [x.encode() for x in WORDS.findall(piece)] for piece in pieces - simple.keys()}
        if len(self.words) > MOST_KEPT:
            self.words.clear()
        ids = self.words
        ids.update(self.vocabulary.encode_words({word for words in (simple.values(), *split.values()) for word in words} - ids.keys()))
        self.kept.update({piece: ids[word] for piece, word in simple.items()})
        self.kept.update({piece: b"".join([ids[word] for word in words]) for piece, words in split.items()})

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """Runs of white space with the word behind them: tokens never cross their borders."""
        if not text or DOUBLE_SPACE.search(text):
            return PIECES.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]] if first else [" " + piece for piece in rest]

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.special.split(text) if self.special and self.special.search(text) else [text] for text in texts]
        pieces = [[self._pieces(part) if i % 2 == 0 else part for i, part in enumerate(own)] for own in parts]
        if len(self.kept) > MOST_KEPT:
            self.kept.clear()
        self._learn({piece for own in pieces for part in own[::2] for piece in part} - self.kept.keys())
        mark = {text: struct.pack("<I", i) for text, i in self.vocabulary.special.items()}
        return [b"".join(mark[part] if isinstance(part, str) else b"".join(map(self.kept.__getitem__, part)) for part in own)
                for own in pieces]


def _encode(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [text or "" for text in part.column(part.num_columns - 1).to_pylist()]
                yield pa.record_batch([*part.columns[:-1], pa.array(encoder.encode(texts), pa.binary())],
                                      names=[*part.schema.names[:-1], "ids"])
    return run


def _decode(token: dict[int, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array([token.get(i) for i in range(max(token) + 1)], pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                packed = [ids or b"" for ids in part.column(part.num_columns - 1).to_pylist()]
                # The tokens of all rows, one behind the other, are the bytes of their texts.
                taken = spelled.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
                if taken.null_count:
                    raise ValueError("a token id is not in the vocabulary")
                _, offsets, data = taken.buffers()
                ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *[len(ids) // 4 for ids in packed]])].tolist()
                data = memoryview(data or b"")
                texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], names=[*part.schema.names[:-1], "text"])
    return run


def _replace(df: DataFrame, used: str, made: str, kind: str, run: Callable) -> DataFrame:
    """Append column ``made``, computed from ``used``; other columns pass through under any name."""
    rest = [name for name in df.columns if name != made]
    numbered = df.select(*[df[f"`{name}`"].alias(f"c{i}") for i, name in enumerate(rest)], df[used].alias("used"))
    schema = ", ".join([f"c{i} {df.schema[name].dataType.simpleString()}" for i, name in enumerate(rest)] + [f"{made} {kind}"])
    done = numbered.mapInArrow(run, schema)
    return done.select(*[done[f"c{i}"].alias(name) for i, name in enumerate(rest)], made)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with column ``ids``: the token ids of ``text`` as packed little-endian 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file, read on the driver.
    Special tokens in a text count as such; none are added.  A null text is
    empty.  An input column ``ids`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        return _replace(docs, "text", "ids", "binary", _encode(Vocabulary(file.read())))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with column ``text`` spelled from ``ids``; broken UTF-8 gives replacement characters."""
    with open(tokenizer, encoding="utf-8") as file:
        return _replace(encoded, "ids", "text", "string", _decode(Vocabulary(file.read()).bytes))


ship_by_value(__name__)
