"""Removing long strings that occur earlier in the collection, by sampled suffix sorting.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
earlier. Instead of sorting every suffix, induced sorting works up from a
sample:

1. Each string of ``LENGTH`` bytes has a sample position that its own bytes
   decide (the smallest hash of its short substrings), so equal strings have
   equal samples. Neighbouring strings share their sample and form a run.
2. Runs are sorted by sample, whole string and place. Spark's sort spills to
   disk, so a table may be far larger than memory. Equal runs then stand
   side by side with the first in front: every later one is a repeat as a
   whole, and the common prefix of neighbours need not be read again.
3. Only runs that share a sample but are not equal stay open: they meet in a
   part of their bytes, as at the ends of a shared passage. Their bytes are
   fetched, and their strings are named one by one and sorted in the same way.

About one run per 25 bytes is sorted, and text itself is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, slices, table_id, task_id

LENGTH = 100
SAMPLE_LENGTH = 48
CHUNK = 1 << 20
"""Bytes hashed at a time; a longer text is read in chunks that overlap by a string less one byte."""
REPEAT, OPEN = 1, 2


class StringHash:
    """Hashes of any substring of a buffer from one pass over it (polynomial, modulo 2^64)."""

    def __init__(self, seed: int, most: int = CHUNK + LENGTH):
        draw = np.random.default_rng(seed)
        base = int(draw.integers(1 << 61, 1 << 62)) * 2 + 1
        self.byte = draw.integers(0, 1 << 64, 256, dtype=np.uint64)
        self.power = np.cumprod(np.full(most, base, dtype=np.uint64))
        self.inverse = np.cumprod(np.full(most, pow(base, -1, 1 << 64), dtype=np.uint64))

    def read(self, raw: np.ndarray) -> None:
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(self.byte[raw] * self.power[: len(raw)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of each substring of one length."""
        found = self.sums[length:] - self.sums[:-length]
        found *= self.inverse[: len(found)]
        return self._mixed(found)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    @staticmethod
    def _mixed(values: np.ndarray) -> np.ndarray:
        values ^= values >> np.uint64(32)
        values *= np.uint64(0x9E3779B97F4A7C15)
        return values


def _chunks(doc_ids: np.ndarray, texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined into buffers of about ``CHUNK`` bytes, with each piece's document, start and place."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for doc_id, text in zip(doc_ids, texts, strict=True):
        for start in range(0, max(1, len(text) - length + 1), CHUNK - length):
            piece = text[start : start + CHUNK - 1]
            if len(piece) < length:
                continue
            if size + len(piece) > CHUNK:
                yield _joined(held)
                held, size = [], 0
            held.append((doc_id, start, piece))
            size += len(piece)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(piece) for _, _, piece in held])
    raw = np.frombuffer(b"".join(piece for _, _, piece in held), np.uint8)
    ends = np.cumsum(sizes)
    return raw, np.array([d for d, _, _ in held]), np.array([s for _, s, _ in held]), ends - sizes, ends


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of fixed blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def sample_runs(docs: DataFrame, length: int = LENGTH, sample_length: int = SAMPLE_LENGTH) -> DataFrame:
    """``sample, run, doc_id, start`` of each run of strings with one sample.

    ``run`` holds the hash of the run's bytes and, in its last 16 bits, the
    number of strings in it.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = StringHash(1)
        place_bits = np.uint64((1 << 21) - 1)
        for batch in batches:
            for raw, doc_ids, offsets, begins, ends in _chunks(batch["doc_id"].to_numpy(), list(batch["text"]), length):
                hashes.read(raw)
                samples = hashes.every(sample_length)
                ranked = (samples & ~place_bits) | np.arange(len(samples), dtype=np.uint64)
                at = _sliding_minimum(ranked, length - sample_length + 1) & place_bits
                changes = np.flatnonzero(at[1:] != at[:-1]) + 1
                cuts = np.unique(np.concatenate([changes, begins, ends - length + 1]))
                starts, stops = cuts[:-1], cuts[1:]
                piece = np.searchsorted(begins, starts, side="right") - 1
                whole = starts <= ends[piece] - length
                starts, stops, piece = starts[whole], stops[whole], piece[whole]
                run = hashes.between(starts, stops - 1 + length) & ~np.uint64(0xFFFF)
                yield pd.DataFrame(
                    {
                        "sample": samples[at[starts]].view(np.int64),
                        "run": (run | (stops - starts).astype(np.uint64)).view(np.int64),
                        "doc_id": doc_ids[piece],
                        "start": starts - begins[piece] + offsets[piece],
                    }
                )

    return docs.where("doc_id is not null and text is not null").mapInPandas(rows, "sample long, run long, doc_id long, start long")


def repeated_runs(runs: DataFrame) -> DataFrame:
    """``sample, doc_id, start, strings, kind`` of runs that repeat an earlier one or stay open."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = np.zeros(4, dtype=np.int64)  # sample and run before this batch, and the place where that run first occurs
        waiting = None  # the first run of the current sample, while no other run has been seen there
        begun = False
        for batch in batches:
            if len(batch) == 0:
                continue
            sample, run, doc_id, start = (batch[name].to_numpy(np.int64) for name in ("sample", "run", "doc_id", "start"))
            new_sample, new_run = np.ones(len(batch), bool), np.ones(len(batch), bool)
            new_sample[1:] = sample[1:] != sample[:-1]
            new_sample[0] = not begun or sample[0] != last[0]
            new_run[1:] = run[1:] != run[:-1]
            new_run[0] = run[0] != last[1]
            new_run |= new_sample
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(batch)), -1))
            first_doc = np.where(first < 0, last[2], doc_id[first])
            first_start = np.where(first < 0, last[3], start[first])
            group = np.cumsum(new_sample)
            several = np.zeros(group[-1] + 1, bool)
            several[group[new_run & ~new_sample]] = True
            kind = np.where(new_run & several[group], OPEN, 0)
            kind[~new_run & ((doc_id != first_doc) | (start != first_start))] = REPEAT
            out = [np.stack([sample, doc_id, start, run & 0xFFFF, kind], axis=1)[kind > 0]]
            if waiting is not None and several[0]:
                out.append(np.array([waiting]))
            if new_sample.any() or several[0]:
                waiting = None
            if new_sample.any() and not several[-1]:
                head = np.flatnonzero(new_sample)[-1]
                waiting = (sample[head], doc_id[head], start[head], run[head] & 0xFFFF, OPEN)
            last, begun = np.array([sample[-1], run[-1], first_doc[-1], first_start[-1]]), True
            yield pd.DataFrame(np.concatenate(out), columns=["sample", "doc_id", "start", "strings", "kind"])

    ordered = runs.repartition("sample").sortWithinPartitions("sample", "run", "doc_id", "start")
    return ordered.mapInPandas(rows, "sample long, doc_id long, start long, strings long, kind long")


def open_runs(joined: DataFrame, length: int) -> DataFrame:
    """``sample, doc_id, start, text`` of every open run, with the run's own bytes."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            out = []
            for doc_id, text, runs, samples in zip(batch["doc_id"], batch["text"], batch["runs"], batch["samples"], strict=True):
                if runs is None or text is None:
                    continue
                opened = np.flatnonzero(np.asarray(runs) & 3 == OPEN)
                for run, sample in zip(runs[opened].tolist(), samples[opened].tolist(), strict=True):
                    start = run >> 18
                    out.append((sample, doc_id, start, text[start : start + (run >> 2 & 0xFFFF) + length - 1]))
            yield pd.DataFrame(out, columns=["sample", "doc_id", "start", "text"])

    return joined.mapInPandas(rows, "sample long, doc_id long, start long, text binary")


def later_strings(runs: DataFrame, length: int) -> DataFrame:
    """``doc_id, start`` of every string in open runs that also starts earlier.

    Equal strings have equal samples, so once runs are dealt by sample, their
    strings are named, sorted and compared where they are.
    """

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, checks = StringHash(2), StringHash(3)
        for batch in batches:
            doc_ids, starts = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
            for raw, rows, offsets, begins, ends in _chunks(np.arange(len(batch)), list(batch["text"]), length):
                names.read(raw), checks.read(raw)
                counts = ends - begins - length + 1
                row = np.repeat(np.arange(len(rows)), counts)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = begins[row] + nth
                yield pd.DataFrame(
                    {
                        "name": names.between(at, at + length).view(np.int64),
                        "mark": checks.between(at, at + length).view(np.int64),
                        "doc_id": doc_ids[rows[row]],
                        "start": starts[rows[row]] + offsets[row] + nth,
                    }
                )

    def later(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # name, mark and first place of the string before this batch
        for batch in batches:
            if len(batch) == 0:
                continue
            table = batch[["name", "mark", "doc_id", "start"]].to_numpy(np.int64)
            new = np.ones(len(table), bool)
            new[1:] = (table[1:, :2] != table[:-1, :2]).any(axis=1)
            new[0] = last is None or (table[0, :2] != last[:2]).any()
            first = np.maximum.accumulate(np.where(new, np.arange(len(table)), -1))
            origin = table[first] if last is None else np.where(first[:, None] < 0, last, table[first])
            repeats = (table[:, 2:] != origin[:, 2:]).any(axis=1)
            last = origin[-1]
            yield pd.DataFrame(table[repeats, 2:], columns=["doc_id", "start"])

    named = runs.repartition("sample").mapInPandas(strings, "name long, mark long, doc_id long, start long")
    return named.sortWithinPartitions("name", "mark", "doc_id", "start").mapInPandas(later, "doc_id long, start long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` and the ``carry`` columns of every row.

    ``kept`` holds the bytes that are left. Order is by ``doc_id``, then
    place in the text; what repeats is judged on the texts as given. With
    ``whole_characters``, a character stays whole unless all its bytes go. A
    null text is empty. Rows with equal ``doc_id`` count as one document, and
    equal places in it do not repeat each other. A row without ``doc_id`` has
    no place in the order and stays as it is.
    """
    carried = {name: f"carry{i}" for i, name in enumerate(carry)}
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    texts = docs.select(task_id("doc_id"), F.col("text").cast("binary").alias("text"), *[F.col(n).alias(c) for n, c in carried.items()])
    packed = F.shiftleft("start", 18) + F.shiftleft("strings", 2) + F.col("kind")
    found = repeated_runs(sample_runs(source, length)).select("doc_id", packed.alias("run"), "sample")
    # Both lists are in the same order, and bounded by the document's length.
    runs = found.groupBy("doc_id").agg(F.collect_list("run").alias("runs"), F.collect_list("sample").alias("samples"))
    joined = texts.join(runs.hint("shuffle_hash"), "doc_id", "left")
    # The whole join is read again below, so its text is shuffled once for both.
    later = later_strings(open_runs(joined, length), length).groupBy("doc_id").agg(F.collect_list("start").alias("later"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            rows = []
            for text, runs, starts in zip(batch["text"], batch["runs"], batch["later"], strict=True):
                text = text or b""
                rows.append(_cut(text, runs, starts, length, whole_characters))
            result = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            for name in carried.values():
                result[name] = batch[name].to_numpy()
            yield result

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    schema += "".join(f", {c} {docs.schema[n].dataType.simpleString()}" for n, c in carried.items())
    result = joined.join(later.hint("shuffle_hash"), "doc_id", "left").mapInPandas(cut, schema)
    return result.withColumn("doc_id", table_id("doc_id")).withColumnsRenamed({c: n for n, c in carried.items()})


def _cut(text: bytes, runs: np.ndarray | None, starts: np.ndarray | None, length: int, whole_characters: bool) -> tuple:
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    if runs is not None:
        runs = np.asarray(runs, dtype=np.int64)
        runs = runs[runs & 3 == REPEAT]
        np.add.at(edges, np.minimum(runs >> 18, len(text)), 1)
        np.add.at(edges, np.minimum((runs >> 18) + (runs >> 2 & 0xFFFF) + length - 1, len(text)), -1)
    if starts is not None:
        starts = np.asarray(starts, dtype=np.int64)
        np.add.at(edges, np.minimum(starts, len(text)), 1)
        np.add.at(edges, np.minimum(starts + length, len(text)), -1)
    if not edges.any():
        return text, len(text), 0, 0
    covered = np.cumsum(edges[:-1]) > 0
    raw = np.frombuffer(text, np.uint8)
    if whole_characters:
        heads = np.flatnonzero(raw & 0xC0 != 0x80)
        covered = np.repeat(np.logical_and.reduceat(covered, heads), np.diff(np.append(heads, len(raw))))
    spans = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
    return raw[~covered].tobytes(), len(text), int(covered.sum()), spans


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
