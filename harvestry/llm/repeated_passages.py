"""Removal of passages that repeat across documents, found by hashing sentences and lines.

Each text is cut into sentences, which end at line ends at the latest. A long sentence is a unit. A short one counts
with as many that follow as make a unit, and with as many that precede, so that every run of whole sentences or lines
is covered by units once it is long enough. A unit's digest is taken from its words with A-Z lowered and blanks
unified, and from its line ends. Globally, the occurrence of smallest ``(doc_id, start)`` is kept and all others are
removed; their character offsets in the original text are returned.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.frames import arrow_map
from harvestry.session import materialize

MIN_CHARS = 40
_UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
UNITS = "digest binary, doc_id long, start int, end int"


def _spans(text: str, min_chars: int) -> dict[tuple[int, int], bytes]:
    """The units of a text: from where to where, and their normalised words."""
    starts, ends, keys = [], [], []
    for unit in _UNIT.finditer(text):
        if stripped := unit[0].lstrip():
            start = unit.end() - len(stripped)
            gap = b"\n" if ends and "\n" in text[ends[-1] : start] else b" "
            keys.append(gap + b" ".join(stripped.encode("utf-8", "replace").translate(_LOWER).split()))
            starts.append(start)
            ends.append(unit.end())
    found = {}
    for i, key in enumerate(keys):
        for step in (1, -1) if len(key) <= min_chars else (1,):
            at, size = i, len(key) - 1
            while size < min_chars and 0 <= at + step < len(keys):
                at += step
                size += len(keys[at])
            if size >= min_chars:
                first, last = min(i, at), max(i, at)
                found[starts[first], ends[last]] = b"".join(keys[first : last + 1])[1:]
    return found


def _units(min_chars):
    def cut(batches):
        for batch in batches:
            digests, ids, starts, ends = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for (start, end), key in _spans(text or "", min_chars).items() if doc_id is not None else ():
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
                    ids.append(doc_id)
                    starts.append(start)
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32())], names=["digest", "doc_id", "start", "end"])
    return cut


def repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per removed unit: ``doc_id``, its span ``[start, end)`` in characters of the original
    text, and the kept occurrence (``kept_doc_id``, ``kept_start``).

    Spans may overlap. Units have ``min_chars`` bytes or more after normalising, so short phrases alone stay. Null and
    empty texts and rows without ``doc_id`` have no units. A passage repeated within one document is removed
    after its first occurrence, which later ones never cut into; a row repeated as a whole is the same occurrence
    and loses nothing.
    """
    units = materialize(arrow_map(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                                  _units(min_chars), UNITS))
    kept = (units.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("kept"),
                                        F.max(F.struct("doc_id", "start", "end")).alias("last"))
            .where("kept < last").select("digest", "kept"))
    return (units.join(kept, "digest").where((F.col("doc_id") > F.col("kept.doc_id")) | (F.col("start") >= F.col("kept.end")))
            .select("doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.start").alias("kept_start")))


def _cut(batches):
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            pieces, at = [], 0
            for span in sorted(spans or (), key=lambda span: span["start"]):
                pieces.append(text[at : max(at, span["start"])])
                at = max(at, span["end"])
            texts.append(None if text is None else "".join(pieces) + text[at:])
        names = [name for name in batch.schema.names if name not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays([*[batch[name] for name in names], pa.array(texts, pa.string())],
                                         names=[*names, "text"])


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the spans of ``passages`` (``doc_id, start, end``); all other columns stay."""
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    names, types = [name for name in docs.columns if name not in ("text", "spans")], dict(docs.dtypes)
    schema = ", ".join([*[f"`{name}` {types[name]}" for name in names], "text string"])
    return arrow_map(docs.select(*names, "text").join(spans, "doc_id", "left"), _cut, schema)
