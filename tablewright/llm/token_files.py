"""Token-id files in Simple-8b coding.

The ids of all documents, in the order of their keys, are cut into blocks.  Blocks are rows of
a Parquet table, so they are written and read by any number of tasks and by any store that
Spark reaches.  Within a block, each 64-bit word has a selector in its top four bits that tells how
many ids share the other sixty.  An id too wide for the narrow selectors escapes into a word of its
own.  Every ``STEP`` ids start with a new word, whose position is kept, so that all steps of a block are packed and
unpacked at once and any of them can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.textscan import ranges, text_slices
from tablewright.operators.ranking import running_total
from tablewright.session import fresh_dir, read_table

#: Ids per word and bits per id of each selector; the last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
STEP = 120

_FILE = "block long, doc_ids array<{kind}>, ends array<int>, n_ids long, steps array<int>, words binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, first word of each step)`` for ids below 2^60."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(-n % STEP, np.uint64)]).reshape(-1, STEP)
    needs = np.searchsorted(np.uint64(1) << BITS.astype(np.uint64), ids, "right").astype(np.int8)
    # The first selector that the next ids all fit, for every place; what lies past a step's end fits any.
    choice = np.full(ids.shape, len(COUNTS) - 1, np.int8)
    for s in range(len(COUNTS) - 2, needs.min() - 1, -1):
        wide = np.where(needs > s, np.arange(STEP, dtype=np.int16), np.int16(STEP + 60))
        next_wide = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1]
        choice[next_wide - np.arange(STEP, dtype=np.int16) >= COUNTS[s]] = s
    at, step = np.zeros(len(ids), np.int64), np.arange(len(ids))
    places, used = [], np.zeros(len(ids), np.int64)
    while len(step):
        places.append(step * STEP + at[step])
        used[step] += 1
        at[step] += COUNTS[choice[step, at[step]]]
        step = step[at[step] < STEP]
    places = np.sort(np.concatenate(places))
    selector = choice.ravel()[places]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat, ends = np.concatenate([ids.ravel(), np.zeros(60, np.uint64)]), (places // STEP + 1) * STEP
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            place = places[mine] + k
            words[mine] |= np.where(place < ends[mine], flat[place], np.uint64(0)) << np.uint64(k * BITS[s])
    return words, (np.cumsum(used) - used).astype(np.int32)


def unpack(words: np.ndarray, steps: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` made ``words`` and ``steps`` of."""
    out = np.zeros(-(-n // STEP) * STEP + 60, np.uint32 if n == 0 or not (words >> np.uint64(60) == len(COUNTS) - 1).any() else np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    step = np.repeat(np.arange(len(steps)), np.diff(np.concatenate([steps, [len(words)]])))
    place = before - before[steps][step] + step * STEP if n else before
    # From the last id of a word to the first: what a step's last word has too many, the next step overwrites.
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = (np.uint64(1) << np.uint64(BITS[s])) - np.uint64(1)
        for k in range(COUNTS[s]):
            inside = place[mine] + k < (step[mine] + 1) * STEP
            out[place[mine][inside] + k] = (words[mine][inside] >> np.uint64(k * BITS[s])) & mask
    return out[:n]


class Numbers(dict):
    """Numbers words as they are first looked up, and lists those that are new."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordMemo:
    """Encodes texts through a tokenizer that treats words apart, each distinct word once.

    Beyond ``LIMIT`` words, those that were used least are forgotten: at least half of all, so that this is rare.
    """

    LIMIT = 1_500_000
    APART = "\0"

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.mark = self.tokenizer.encode(self.APART, add_special_tokens=False).ids[0]
        self.numbers = Numbers()
        self.start, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.uses = np.zeros(0, np.int32)

    def forget(self) -> None:
        """Keeps the words used most, no more than half of ``LIMIT``; older uses then count for less."""
        most = self.LIMIT // 2
        kept = np.flatnonzero(self.uses > max(1, np.partition(self.uses, -most - 1)[-most - 1]))
        used = np.zeros(len(self.uses), bool)
        used[kept] = True
        numbers = Numbers()
        numbers.update(zip(compress(self.numbers, used.tolist()), range(len(kept))))
        self.numbers = numbers
        self.ids = self.ids[ranges(self.start[kept], self.length[kept])]
        self.length, self.uses = self.length[kept], self.uses[kept] // 2
        self.start = np.cumsum(self.length) - self.length

    def learn(self, words: list[str]) -> None:
        """Encodes new words in one go, with a mark between them; words that hold the mark go one by one."""
        odd = np.fromiter((self.APART in w for w in words), bool, len(words))
        plain = [w for w in words if self.APART not in w]
        start, length, ids = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.zeros(0, np.uint32)
        if plain:
            joined = f" {self.APART} ".join(plain)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            length[~odd] = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
            ids = np.delete(ids, marks)
            start[~odd] = np.cumsum(length[~odd]) - length[~odd]
        for k in np.flatnonzero(odd):
            own = self.tokenizer.encode(words[k], add_special_tokens=False).ids
            start[k], length[k] = len(ids), len(own)
            ids = np.concatenate([ids, np.array(own, np.uint32)])
        self.start = np.concatenate([self.start, len(self.ids) + start])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all texts, how many each has)``."""
        if len(self.numbers) > self.LIMIT:
            self.forget()
        words = [t.replace("\n", " ").split(" ") for t in texts]
        count = np.array([len(w) for w in words])
        index = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, count.sum())
        if self.numbers.new:
            self.learn(self.numbers.new)
            self.numbers.new = []
        uses = np.bincount(index, minlength=len(self.length)).astype(np.int32)
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        length = self.length[index]
        total = np.concatenate([[0], np.cumsum(length)])
        edges = np.concatenate([[0], np.cumsum(count)])
        return self.ids[ranges(self.start[index], length)], np.diff(total[edges])


_memos: dict[int, WordMemo] = {}


def encode_texts(model: str, texts: list[str], words_apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(ids of all texts, how many each has)``; a Python worker keeps its memo between tasks."""
    key = hash(model)
    if key not in _memos:
        _memos.clear()
        _memos[key] = WordMemo(model)
    if words_apart:
        return _memos[key].encode(texts)
    found = [np.array(_memos[key].tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]
    return np.concatenate([*found, np.zeros(0, np.uint32)]), np.array([len(x) for x in found])


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def write_token_file(docs: DataFrame, path: str, model: str, end_id: int, words_apart: bool = False,
                     key: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of all texts, each followed by ``end_id``, in ascending order of ``key``.

    ``model`` is the tokenizer's JSON text.  ``words_apart`` may be set for tokenizers that drop spaces and line ends
    and let nothing reach across them; it saves encoding a word again.  A null text counts as an
    empty one, which has the end id alone.  Texts with one key follow each other in any order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
                ids, count = encode_texts(shared.value, texts, words_apart)
                ends = np.cumsum(count)
                ids = np.insert(ids, ends, end_id)
                words, steps = pack(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), one_list(batch.column(0).slice(at, end - at)), one_list(pa.array((ends + np.arange(1, end - at + 1)).astype(np.int32))),
                     pa.array([len(ids)]), one_list(pa.array(steps)), pa.array([words.astype("<u8").tobytes()])],
                    names=["block", "doc_ids", "ends", "n_ids", "steps", "words"])
                block += 1

    kind = docs.schema[key].dataType.simpleString()
    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(encode, _FILE.format(kind=kind)).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and ``ids`` (little-endian 32-bit) of each document in a token file."""
    blocks = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, keys, ends, n, steps, words = (batch.column(k)[row] for k in range(6))
                ends = ends.values.to_numpy()
                ids = unpack(np.frombuffer(words.as_py(), "<u8"), steps.values.to_numpy(zero_copy_only=False), n.as_py()).astype("<u4")
                starts = np.concatenate([[0], ends[:-1]])
                own = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(np.full(len(own), block.as_py())), pa.array(starts.astype(np.int64)), pa.array((ends - starts).astype(np.int64)),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    names=["doc_id", "block", "within", "n_tokens", "ids_crc32", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    decoded = blocks.select("block", "doc_ids", "ends", "n_ids", "steps", "words").mapInArrow(
        decode, f"doc_id {kind}, block long, within long, n_tokens long, ids_crc32 long, ids binary")
    before = running_total(blocks.select("block", "n_ids"), ["block"], "n_ids", name="upto")
    return decoded.join(before, "block").select(
        "doc_id", (F.col("upto") - F.col("n_ids") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")


def tokenize_documents(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """All documents as token ids, written to a new file and read back.

    The tokenizer ``word_bpe_49k.json`` is looked for in ``model_dir``, or else in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    with open(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    path = fresh_dir(spark, "token-files")
    write_token_file(read_table(spark, tables_dir, "documents"), path, model, end_id=1, words_apart=True)
    return read_token_file(spark, path).drop("ids")
