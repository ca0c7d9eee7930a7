"""Token counts of whole texts, by a tokenizer's own library.

Tasks hand the library batches of about equal size, whatever the lengths of the
texts, and keep nothing but the counts.  A long text goes in pieces: it is cut at
single spaces between two words, where no token of either kind of tokenizer can
reach across.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.shipping import ship_by_value

BATCH = 1 << 18  # characters that the library encodes at once
PIECE = 1 << 16
BORDER = re.compile(r"\S(?= \S)")
LIMIT = 1024


def _load(content: bytes, kind: str) -> tuple[Callable[[list[str]], list[int]], int]:
    """A function from texts to token counts, and how many characters to leave out where a text is cut."""
    if kind == ".json":
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps every core busy with tasks of its own
        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], 0
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        # Where the library puts a space before every text, that one stands for the space at the cut.
        leads = processor.encode("a", out_type=str)[0].startswith("▁")
        return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)], int(leads)
    raise ValueError(f"no library reads tokenizer files that end in {kind!r}")


def _pieces(text: str, skip: int) -> Iterator[str]:
    """Consecutive pieces of a text, of about ``PIECE`` characters where it has borders."""
    start = 0
    while len(text) - start > PIECE:
        border = BORDER.search(text, start + PIECE)
        if not border:
            break
        yield text[start:border.end()]
        start = border.end() + skip
    yield text[start:] if start else text


def _count(content: bytes, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, skip = _load(content, kind)
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            rows, pieces, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                for piece in _pieces(text.as_py() or "", skip):
                    rows.append(row)
                    pieces.append(piece)
                    size += len(piece)
                    if size >= BATCH:
                        np.add.at(totals, rows, count(pieces))
                        rows, pieces, size = [], [], 0
            if pieces:
                np.add.at(totals, rows, count(pieces))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(totals)], names=["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Length of every document in bytes and tokens: a row per input row.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  ``tokenizer`` is
    the path of a file of the library tokenizers (``.json``) or sentencepiece
    (``.model``), read on the driver.  Begin, end and padding tokens don't count;
    strings of special tokens inside a text are read as the library does by
    default.  A null or empty text has no tokens.
    """
    with open(tokenizer, "rb") as file:
        run = _count(file.read(), os.path.splitext(tokenizer)[1])
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


ship_by_value(__name__)
