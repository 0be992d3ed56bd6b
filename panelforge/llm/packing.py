"""Packing tokenised documents into fixed-length training sequences.

Documents arrive one after the other.  Whole sequences are cut off first; the rest
of a document goes where it keeps the sum of squares of the number of open
sequences per fill level lowest, which keeps levels mixed so that later pieces find
exact gaps.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import text_groups
from panelforge.llm.storage import read_table

END_OF_DOCUMENT = 1
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: What the tokenizer counts as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it, or white space at the end.
PART = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A part with a single space or line break, and how the vocabulary writes these two.
PLAIN_PART, PLAIN_MARKS = re.compile(r"[ \n]\S"), ("Ġ", "Ċ")


class Numbers(dict):
    """Numbers keys as they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class WordTokenizer:
    """Ids of a byte-level BPE tokenizer file, remembering those of words.

    Such a tokenizer never joins white space to the word before it, so a text may be
    cut there.  Names of special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.begins_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_part[[i for token, i in vocabulary.items() if token.startswith(PLAIN_MARKS)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.ids, self.starts, self.sizes = array("I"), array("q"), array("q")

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts.  Plain ones are encoded as one text, in which
        only their first ids begin with a space or line break."""
        plain = np.fromiter((PLAIN_PART.match(p) is not None for p in parts), bool, len(parts))
        text = "".join(compress(parts, plain))
        others = self.tokenizer.encode_batch_fast([text, *compress(parts, ~plain)], add_special_tokens=False)
        ids = [np.array(found.ids, np.uint32) for found in others]
        sizes = np.empty(len(parts), np.int64)
        sizes[plain] = np.diff(np.append(np.flatnonzero(self.begins_part[ids[0]]), len(ids[0])))
        sizes[~plain] = [len(x) for x in ids[1:]]
        starts = np.empty_like(sizes)
        order = np.argsort(~plain, kind="stable")
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids.frombytes(np.concatenate(ids).tobytes())
        self.starts.frombytes(starts.tobytes())
        self.sizes.frombytes(sizes.tobytes())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.forget()
        found = [PART.findall(text) for text in texts]
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(found)), np.int64)
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        lo, counts = np.frombuffer(self.starts, np.int64)[which], np.frombuffer(self.sizes, np.int64)[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(self.ids, np.uint32)[np.arange(ends[-1]) + np.repeat(lo - ends[:-1], counts)]
        return np.split(ids, ends[np.cumsum([len(parts) for parts in found])[:-1]])


@lru_cache(1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that later ones know its words."""
    return WordTokenizer(path)


class Packer:
    """Open sequences by fill level.  A piece is (row, start, ids)."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length + 1)]

    def add(self, row: object, ids: np.ndarray) -> Iterator[list]:
        """Take one document; yields the sequences that are now full."""
        whole = len(ids) // self.length * self.length
        for at in range(0, whole, self.length):
            yield [(row, at, ids[at : at + self.length])]
        size = len(ids) - whole
        if not size:
            return
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((row, whole, ids[whole:]))
        if level + size == self.length:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def level_for(self, size: int) -> int:
        """The level whose move by ``size`` adds least to the sum of squares; of equal
        ones the fullest.  Level 0 opens a sequence, and a full one no longer counts."""
        before, after = self.counts[: self.length - size + 1], self.counts[size:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] -= 2 * after[-1] + 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def close(self) -> Iterator[list]:
        """Fill the fullest open sequences with cuts from the emptiest; one at most
        is left with a gap."""
        left = [pieces for level in self.open for pieces in level]
        while left:
            pieces = left.pop()
            gap = self.length - sum(len(p[2]) for p in pieces)
            while gap and left:
                row, start, ids = left[0].pop()
                cut = max(0, len(ids) - gap)
                pieces.append((row, start + cut, ids[cut:]))
                gap -= len(ids) - cut
                if cut:
                    left[0].append((row, start, ids[:cut]))
                elif not left[0]:
                    left.pop(0)
            yield pieces


def _pack(path: str, length: int) -> Callable:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, packer = worker_tokenizer(path), Packer(length)
        sequence, out, size = TaskContext.get().partitionId() << 33, [], 0
        columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]

        def frame() -> pd.DataFrame:
            return pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

        def full() -> Iterator[list]:
            for batch in batches:
                ids = batch["doc_id"].astype("Int64").tolist()
                for first, group in text_groups(batch["text"].tolist(), 1 << 20):
                    for k, found in enumerate(tokenizer.encode([text.decode("utf-8", "replace") for text in group])):
                        tokens = np.append(found, np.uint32(END_OF_DOCUMENT))
                        yield from packer.add((ids[first + k], len(tokens)), tokens)
            yield from packer.close()

        for pieces in full():
            offset = 0
            for (doc_id, total), start, ids in pieces:
                out.append((doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            sequence, size = sequence + 1, size + offset
            if size > 1 << 20:
                yield frame()
                out, size = [], 0
        yield frame()

    return rows


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` in sequences of at most ``length`` tokens.

    A document is its ids and an end token; a null text is the end token alone.
    Columns: ``doc_id``, ``start`` of the piece in its document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``tokens``, the
    ids as little-endian unsigned 32-bit numbers.  Each task packs its own rows and
    leaves at most one sequence with a gap."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    shape = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return rows.mapInPandas(_pack(tokenizer, length), shape)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    pieces = packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_path(), 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
