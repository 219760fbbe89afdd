"""Packing documents into training sequences of fixed length.

Each text becomes token ids and an end id, cut into pieces of at most one
sequence.  The pieces are dealt at random into groups of bounded size, and each
group is packed by first-fit decreasing: the longest piece first, always into
the first sequence with room.  A tournament tree over the free room finds that
sequence in logarithmic time.  Groups are independent, so they run in parallel,
and with thousands of pieces each they leave hardly more padding than one
packing of everything would.

A null or empty text still holds its end id.  Repeated rows are packed each.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.text import as_bytes

#: Distinct words whose ids one Python worker remembers.
REMEMBERED_WORDS = 300_000
_TEXTS_AT_ONCE = 512
#: An ASCII letter followed by one full stop or comma that ends the word.
_ENDING = (b".", b",")
#: Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from U+0100 on.
_BYTE_SYMBOLS = {byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class _WordIds(dict):
    """Token ids (little-endian, 32 bits) of white-space separated words, filled as words come.

    The tokenizer never joins characters across white space, and it lower-cases
    its input, so a text's ids are those of its lower-cased words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and max(text) <= "\xff":
            # Latin letters are one unit to the tokenizer, so the merges alone decide.
            ids = [token.id for token in self.model.tokenize(text.lower().encode().decode("latin-1").translate(_BYTE_SYMBOLS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > 2 and word.endswith(_ENDING) and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        # Special tokens are matched before lower-casing, so texts that may hold one keep their case.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


@cache
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, text: str = "text", key: str = "doc_id", tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids: key, start, length, ids_crc32, doc_tokens, and the ids as an array if asked for."""
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer or default_tokenizer()).of
        for batch in (whole.slice(at, _TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, _TEXTS_AT_ONCE)):
            rows, starts, lengths, sums, totals, pieces = [], [], [], [], [], []
            for i, data in enumerate(as_bytes(batch.column(1))):
                ids = memoryview(ids_of(data) + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append(i)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(total)
                    if with_ids:
                        pieces.append(piece)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            names = [key, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(key, text).mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; no item is longer than ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i holds the largest room below it; its children are 2i and 2i + 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence that each lies in and its offset there."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())  # a repeated task deals the same way
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(draw.integers(groups, size=batch.num_rows))], [*batch.schema.names, "sequence_id"])

    def fill(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group[length].to_numpy(), capacity)
        sequence = (group["sequence_id"].to_numpy() << 32) + bins
        return group.set_column(group.schema.get_field_index("sequence_id"), "sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(deal, f"{own}, sequence_id long").groupBy("sequence_id").applyInArrow(fill, f"{own}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1, group_documents: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece with its sequence and offset."""
    groups = max(1, -(-docs.count() // group_documents))
    return pack(token_pieces(docs, text, key, tokenizer, capacity, end_id, with_ids), groups, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with their ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))
