"""Packing token streams into training sequences of several context sizes.

Each document is tokenised once and routed to the smallest context size that
holds it; what exceeds the largest size fills whole windows of its own. Every
size is packed with the longest waiting piece first. The room left in a
window takes the longest piece that fits, from its own size or a shorter one,
and only when none fits is a piece cut. So windows are full: their lengths
are the context sizes, all powers of two, and nothing is padded.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, slices, table_id, task_id, tokenizer_file

CONTEXT_SIZES = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536
"""Tokens of one step group; its sequences all have one context size."""
END_OF_DOCUMENT = 1
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = "<|endoftext|>"
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]{5000,}")
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "context_size int, step_id long"
)


class Encoder:
    """Byte-level BPE from a rank file's content. The end-of-text marker is one token wherever it stands."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        marker = {TEXT_END: merges.pop(TEXT_END.encode(), len(merges))}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=marker)
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``.

        Splitting a very long run of white space would take one nested call
        for each character, so such runs are encoded on their own: all of it
        at the end of a text, else all but the last character, which belongs
        to the next word.
        """
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() == len(text) or text.startswith(TEXT_END, run.end())
            end = run.end() - (not last)
            ids += self.words.encode(text[done : run.start()], allowed_special="all") + self.whole.encode(text[run.start() : end])
            done = end
        return ids + self.words.encode(text[done:], allowed_special="all")


class Packer:
    """Packs the pieces of one partition; holds at most a few windows' worth of ids per size."""

    def __init__(self, partition: int, sizes: tuple[int, ...] = CONTEXT_SIZES, step_tokens: int = STEP_TOKENS):
        self.sizes, self.step_tokens = sorted(sizes), step_tokens
        self.first = partition << 33  # sequence and step numbers of partitions do not meet
        self.sequences, self.steps = 0, 0
        self.waiting: dict[int, list[tuple]] = {}  # pieces by length
        self.lengths = 0  # bit n is set if a piece of length n waits
        self.tokens = dict.fromkeys(self.sizes, 0)  # waiting, by the size they are routed to
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Route one document: whole largest windows at once, the rest to its context size."""
        largest, start = self.sizes[-1], 0
        while len(ids) - start >= largest:
            self._emit(largest, [(doc_id, start, ids[start : start + largest], len(ids))])
            start += largest
        if start < len(ids):
            self._wait((doc_id, start, ids[start:], len(ids)))

    def pack(self, keep: int) -> None:
        """Fill windows, largest size first, while more than ``keep`` tokens wait for a size."""
        for size in reversed(self.sizes):
            while self.tokens[size] > max(keep, size):
                self._emit(size, self._fill(size))

    def finish(self) -> None:
        """Pack what is left into windows whose lengths are powers of two."""
        self.pack(0)
        left = sum(self.tokens.values())
        while left:
            size = min(self.sizes[-1], 1 << (left.bit_length() - 1))
            self._emit(size, self._fill(size))
            left -= size

    def _route(self, length: int) -> int:
        return self.sizes[bisect_left(self.sizes, length)]

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2])
        self.waiting.setdefault(length, []).append(piece)
        self.lengths |= 1 << length
        self.tokens[self._route(length)] += length

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        self.tokens[self._route(length)] -= length
        return piece

    def _fill(self, size: int) -> list[tuple]:
        """Pieces of exactly ``size`` tokens in all; at least that many must wait."""
        window, room = [], size
        while room:
            fitting = self.lengths & ((2 << room) - 1)
            if fitting:
                piece = self._take(fitting.bit_length() - 1)
            else:
                doc_id, start, ids, total = self._take((self.lengths & -self.lengths).bit_length() - 1)
                piece = (doc_id, start, ids[:room], total)
                self._wait((doc_id, start + room, ids[room:], total))
            window.append(piece)
            room -= len(piece[2])
        return window

    def _emit(self, size: int, pieces: list[tuple]) -> None:
        sequence, offset = self.first + self.sequences, 0
        self.sequences += 1
        step, filled = self.open_steps.get(size, (None, self.step_tokens))
        if filled >= self.step_tokens:
            step, filled = self.first + self.steps, 0
            self.steps += 1
        self.open_steps[size] = (step, filled + size)
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), crc32(ids), total, sequence, offset, size, step))
            offset += len(ids)

    def packed(self) -> pd.DataFrame:
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=names)


def pack_documents(docs: DataFrame, rank_file: str, sizes: tuple[int, ...] = CONTEXT_SIZES) -> DataFrame:
    """One row per piece of a document in a sequence.

    Documents are packed where they are read, so no text or token moves
    between tasks, and a lost task is simply packed again. A null or empty
    text is a document of its end token alone; repeated rows are documents of
    their own; other columns of ``docs`` are ignored. ``sequence_id`` and
    ``step_id`` are unique but not gapless over partitions.
    """
    context = docs.sparkSession.sparkContext
    with open(rank_file, "rb") as file:
        ranks = context.broadcast(file.read())  # one vocabulary, of fixed size

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = Encoder(ranks.value)
        packer = Packer(TaskContext.get().partitionId(), sizes)
        for batch in slices(batches, "text", 4_000_000):
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) if isinstance(text, str) else []
                ids.append(END_OF_DOCUMENT)
                packer.add(int(doc_id), np.array(ids, dtype="<u4"))
            packer.pack(keep=64 * packer.sizes[-1])
            yield packer.packed()
        packer.finish()
        yield packer.packed()

    packed = docs.select(task_id("doc_id"), F.col("text").cast("string")).mapInPandas(rows, PIECE_SCHEMA)
    return packed.withColumn("doc_id", table_id("doc_id"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(RANK_FILE))
