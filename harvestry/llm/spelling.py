"""Spelling variants: words that differ by one letter, and the common form that each rare one stands for.

One insertion, deletion or replacement moves the letter counts of a word by a squared distance of at most two.
Matrix products of letter-count blocks (Gram matrices) give all distances of a block at once; the few pairs at
most two apart, of equal or adjacent lengths, are then checked letter by letter. One edit leaves the first or the
second half of a word as it is, so a block holds only words that share a half, and no pair is missed.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.frames import arrow_map, map_groups
from harvestry.session import materialize

SHORTEST, RATIO = 7, 10
TILE, TILE_LETTERS = 1024, 1 << 16
HELD_WORDS, PAIRS = 200_000, 65_536


def _letter_places() -> np.ndarray:
    """Column of each letter (as a Latin-1 byte) in the count matrix: a to z, then the accented ones."""
    place = np.zeros(256, np.uint8)
    place[97:123] = np.arange(26)
    place[192:256] = 26 + np.arange(64)
    return place


_PLACE = _letter_places()
LETTERS = 90


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n``: how often each run of letters (A-Z, a-z, U+00C0 to U+00FF) occurs in the column ``text``.

    Only A-Z are lower-cased. Runs of fewer than ``shortest`` letters are left out; null texts have none.
    """
    runs = re.compile("[a-z\u00c0-\u00ff]{%d,}" % shortest)

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                if text.is_valid:
                    found.update(runs.findall(text.as_py().lower().decode()))
                if len(found) > HELD_WORDS:
                    yield _counted(found)
                    found = Counter()
        yield _counted(found)

    return arrow_map(docs.select(F.col("text").cast("string")), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])


def _blocks(words: DataFrame) -> DataFrame:
    """A row for each block that a word is in: ``cell, tile, cross, short, second, word, n``.

    Words of ``short`` letters, and those of one more, share a block if they share their first half of that length,
    or (``second``) the rest. Large blocks are cut into tiles, and each pair of tiles meets in one cell
    (``cross``), so no task needs a whole block.
    """
    size = F.char_length("word")

    def half(short, second):
        first = F.floor(short / 2).cast("int")
        part = F.substring("word", size - short + first + 1, short) if second else F.substring("word", F.lit(1), first)
        return F.struct(short.cast("int").alias("short"), F.lit(second).alias("second"), part.alias("part"))

    blocks = F.array(*[half(short, second) for short in (size, size - 1) for second in (False, True)])
    keyed = words.withColumn("shared", F.explode(blocks)).select("word", "n", "shared.short", "shared.second", F.xxhash64("shared").alias("block"))
    tiles = F.greatest(F.ceil(F.count("*") / TILE), F.ceil(F.sum("short") / TILE_LETTERS)).cast("int")
    large = keyed.groupBy("block").agg(tiles.alias("tiles")).where("tiles > 1")
    dealt = keyed.join(large, "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("word", F.lit("tile")), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    cell = F.xxhash64("block", F.least("tile", "other"), F.greatest("tile", "other"))
    return dealt.select(cell.alias("cell"), "tile", (F.col("tile") != F.col("other")).alias("cross"), "short", "second", "word", "n")


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter is in each row of ``letters`` (Latin-1 bytes, filled up with zeros)."""
    row, column = np.nonzero(letters)
    counts = np.bincount(row * LETTERS + _PLACE[letters[row, column]], minlength=len(letters) * LETTERS)
    # Single precision is exact for whole numbers below 2 ** 24.
    return counts.reshape(len(letters), LETTERS).astype(np.float32 if letters.shape[1] < 2048 else np.float64)


def one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the words in the rows of ``a`` and ``b`` differ by one edit, and how many letters they share before it.

    ``longer`` tells how many letters more those of ``b`` have: none or one.
    """
    place = np.arange(a.shape[1])
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), len(place))
    # After the first difference the rest must agree, in a longer word one letter later.
    rest = np.take_along_axis(a, np.maximum(place - longer[:, None], 0), axis=1)
    return ((b == rest) | (place <= first[:, None])).all(axis=1) & (first < len(place)), first


def near_words(table: pa.Table):
    """``word, near, near_n`` for each two words of a cell of ``table`` that differ by one edit, in both directions."""
    words = np.array([word.encode("latin-1") for word in table["word"].to_pylist()])
    letters = words.view(np.uint8).reshape(len(words), -1)
    sizes = np.count_nonzero(letters, axis=1)
    cell, tile, cross, short, second, n = (table[name].to_numpy() for name in ("cell", "tile", "cross", "short", "second", "n"))
    counts = letter_counts(letters)
    squares = (counts * counts).sum(axis=1)
    for at in range(0, len(words), 512):
        strip = slice(at, at + 512)
        distance = squares[strip, None] + squares - 2 * (counts[strip] @ counts.T)
        a, b = np.nonzero((distance <= 2) & (cell[strip, None] == cell))
        a += at
        longer = sizes[b] - sizes[a]
        # Each pair once: in the block of its shorter word's length, and in the cell of its two tiles.
        once = (sizes[a] == short[a]) & ((longer == 1) | (longer == 0) & (a < b)) & (~cross[a] | (tile[a] != tile[b]))
        a, b, longer = a[once], b[once], longer[once]
        for part in range(0, len(a), PAIRS):
            left, right = a[part : part + PAIRS], b[part : part + PAIRS]
            near, first = one_edit(letters[left], letters[right], longer[part : part + PAIRS])
            # Words may share both halves; the block of the first one counts then.
            near &= (first >= short[left] // 2) != second[left]
            left, right = left[near], right[near]
            both, others = np.concatenate((left, right)), np.concatenate((right, left))
            yield pa.RecordBatch.from_arrays([table["word"].take(pa.array(both)).combine_chunks(), table["word"].take(pa.array(others)).combine_chunks(),
                                              pa.array(n[others])], names=["word", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word that has one ends. Links double in reach each round."""
    links = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = materialize(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            return links


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``counts`` (``word, n``; each word once).

    Words are near if they differ by one inserted, deleted or replaced letter. ``form`` is the near word of largest
    ``n`` (ties: the first in code-point order) if that is at least ``ratio`` times the word's own, else null;
    ``root`` follows the forms to the last one and is the word itself where there is none; ``n_near`` counts the
    near words. Forms grow by ``ratio`` (above 1) with each step, so chains end. An empty table gives no rows.
    """
    counts = materialize(counts.select("word", "n"))
    near = map_groups(_blocks(counts), "cell", near_words, "word string, near string, near_n long", rows=256)
    none = counts.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    rows = none.unionByName(near.withColumn("n", F.lit(None).cast("long"))).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    forms = materialize(rows.select("word", "n", "n_near", F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
