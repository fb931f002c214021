"""Token ids of whole texts with a public tokenizer, encoding every distinct word once per task."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.bytetext import SpanHasher, text_chunks
from harvestry.llm.frames import arrow_map, keep

TOKENIZER = "byte_bpe_50k.json"
KNOWN_UNITS = 1_000_000
AT_ONCE = 1 << 13  # units that the tokenizer gets in one call, as its results are large
CHUNK_BYTES = 1 << 20  # texts encoded together; hashing them takes many times their size
END_ID = 1


def tokenizer_path(name: str = TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class UnitEncoder:
    """Encodes texts with a byte-level BPE tokenizer of the GPT-2 kind.

    Its split pattern never joins a word with the single blank after it, so a text may be cut before such a
    blank without changing its ids. These units repeat a lot: each distinct one is encoded once and then found
    by its hash. The memory is emptied when it holds ``KNOWN_UNITS`` units, which changes no result.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    @staticmethod
    def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        plain = (data > 0x20) & (data < 0x7F)
        # Two-byte letters from U+00C0 on are no blanks; other bytes above 0x7F may belong to one.
        letter = (data >= 0xC3) & (data <= 0xDF)
        ends = plain.copy()
        ends[1:] |= letter[:-1]
        cut = np.zeros(len(data) + 1, bool)
        cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & ends[:-2] & (plain | letter)[2:] if len(data) > 2 else False
        cut[offsets[:-1]] = True
        cut[len(data)] = False
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, and where each text's ids start (with the end as last entry)."""
        starts = self._unit_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_UNITS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if not known.all():
            raw, new = data.tobytes(), first[~known]
            units = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            sizes, ids = [], [self.ids]
            for begin in range(0, len(units), AT_ONCE):
                found = [x.ids for x in self.tokenizer.encode_batch_fast(units[begin : begin + AT_ONCE], add_special_tokens=False)]
                sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter((i for x in found for i in x), np.uint32, int(sizes[-1].sum())))
            sizes = np.concatenate(sizes)
            place = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate(ids)
            # Both lists of hashes are sorted, so each new unit goes where the search has ended.
            fresh = ~known
            self.hashes = np.insert(self.hashes, at[fresh], hashes[fresh])
            self.starts = np.insert(self.starts, at[fresh], place)
            self.sizes = np.insert(self.sizes, at[fresh], sizes)
            at += np.cumsum(fresh) - fresh
        sizes, begins = self.sizes[at][which], self.starts[at][which]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


def encoder(name: str) -> UnitEncoder:
    """The task's encoder, from the copy of the tokenizer file that Spark sent to this executor."""
    return keep(f"encoder {name}", lambda: UnitEncoder(SparkFiles.get(name)))


def encoded(df: DataFrame, tokenizer: str, rows, schema: str) -> DataFrame:
    """Maps ``doc_id, text`` through ``rows(doc_ids, ids, bounds)``, which yields columns for each chunk."""
    df.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"], CHUNK_BYTES):
                ids, bounds = encoder(name).encode(data, offsets)
                yield pa.RecordBatch.from_pydict(rows(batch["doc_id"].slice(first, last - first), ids, bounds))

    return arrow_map(df.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)
