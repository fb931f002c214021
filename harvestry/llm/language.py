"""Language of texts by the nearest of several centroids per language.

A text is a vector of its letter n-grams (one to four letters, word ends included), hashed to a fixed number of
features, weighted by TF-IDF and normalised. The example texts of each language are clustered, so that a language
written in several manners has a centroid for each. A text gets the language of the centroid with the largest
cosine; one that is further from it than almost all examples are from theirs is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.frames import arrow_map, ship_package
from harvestry.session import materialize
from harvestry.sources.tables import checked_broadcast

FEATURES, LONGEST, CLUSTERS = 1 << 14, 4, 4
EXAMPLES, STRAY = 1_000, 0.01
CHUNK, CHUNK_TEXTS = 1 << 18, 1 << 12
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Whether code points are letters of any script."""
    if not _letters:
        _letters.append(np.array([chr(code).isalpha() for code in range(0x110000)]))
    return _letters[0][codes]


@dataclass
class Vectors:
    """Sparse rows: text ``of[i]`` has ``feature[i]`` with ``weight[i]``, sorted by text."""

    texts: int
    of: np.ndarray
    feature: np.ndarray
    weight: np.ndarray


def ngram_counts(texts: list[str]) -> Vectors:
    """How often each text has each n-gram of letters; case and everything between words are ignored."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le"), np.uint32)
    letter = _is_letter(codes)
    # One blank stays after each word, and belongs to it.
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    sizes = np.array([len(text) + 1 for text in lowered])
    sizes[0] += 1
    of = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)[kept]
    letter, codes = letter[kept], np.where(letter[kept], codes[kept], np.uint32(0))
    keys, hashed = [], np.zeros(len(codes), np.uint32)
    for length in range(1, LONGEST + 1):
        places = max(0, len(codes) - length + 1)
        hashed = _mixed(hashed[:places] + codes[length - 1 :] * np.uint32(0x9E3779B1) + np.uint32(length))
        # Blanks may stand only at the ends, so that an n-gram is of one word; alone they say nothing.
        inner = letter.copy() if length == 1 else np.ones(places, bool)
        for place in range(1, length - 1):
            inner &= letter[place : place + places]
        keys.append((of[length - 1 :] * np.uint32(FEATURES) + hashed % np.uint32(FEATURES))[inner])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    found = keys[first]
    return Vectors(len(texts), found // FEATURES, found % FEATURES, np.diff(np.append(first, len(keys))).astype(np.float32))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    return values ^ (values >> np.uint32(13))


def _chunks(texts: pa.Array):
    """Texts without null ones, in lists of bounded size; a long text makes a list of its own."""
    held, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and (size + len(text) > CHUNK or len(held) == CHUNK_TEXTS):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def weighted(counts: Vectors, idf: np.ndarray) -> Vectors:
    """The TF-IDF vectors, of length one."""
    weight = (1 + np.log(counts.weight)) * idf[counts.feature]
    length = np.sqrt(np.bincount(counts.of, weight * weight, minlength=counts.texts))
    return Vectors(counts.texts, counts.of, counts.feature, (weight / length[counts.of]).astype(np.float32))


def cosines(vectors: Vectors, centroids: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each centroid; 0 for texts without letters."""
    out = np.zeros((vectors.texts, len(centroids)), np.float32)
    if len(vectors.of):
        starts = np.flatnonzero(np.concatenate(([True], vectors.of[1:] != vectors.of[:-1])))
        out[vectors.of[starts]] = np.add.reduceat(centroids.T[vectors.feature] * vectors.weight[:, None], starts, axis=0)
    return out


def clustered(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids, of length one, of unit vectors grouped by cosine."""
    centroids = rows.mean(axis=0, keepdims=True)
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.concatenate((centroids, rows[[np.argmin((rows @ centroids.T).max(axis=1))]]))
    for _ in range(rounds):
        near = np.argmax(rows @ centroids.T, axis=1)
        centroids = np.stack([rows[near == at].mean(axis=0) for at in np.unique(near)])
        centroids /= np.sqrt((centroids * centroids).sum(axis=1, keepdims=True))
    return centroids


@dataclass
class Model:
    """``languages[i]`` and ``limits[i]`` (the least cosine to trust) belong to the row ``centroids[i]``."""

    idf: np.ndarray
    languages: list[str]
    limits: np.ndarray
    centroids: np.ndarray


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF of every feature over all rows of ``text``."""

    def count(batches):
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for texts in _chunks(batch["text"]):
                total += np.bincount(ngram_counts(texts).feature, minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate(([rows], total)))], names=["feature", "n"])

    found = arrow_map(texts.select("text"), count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(FEATURES + 1)
    n[found["feature"].to_numpy() + 1] = found["n"].to_numpy()
    return (np.log((1 + n[0]) / (1 + n[1:])) + 1).astype(np.float32)


def fit(examples: DataFrame, per_language: int = EXAMPLES, clusters: int = CLUSTERS) -> Model:
    """Learns the languages of ``examples`` (``doc_id, text, lang``; rows without ``lang`` say nothing).

    Frequencies cover all examples. Clusters are fitted on about ``per_language`` texts of each language, chosen by
    a hash of ``doc_id``. The model has 64 KB for each centroid, so its size hangs on the number of languages only.
    """
    examples = examples.where("lang is not null").select("doc_id", F.col("text").cast("string"), "lang")
    idf = inverse_frequencies(examples)
    # Broadcast, so that only the chosen texts are shuffled.
    share = checked_broadcast(materialize(examples.groupBy("lang").agg((per_language / F.count("*")).alias("share"))), "languages")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = examples.join(share, "lang").where(chance < F.col("share")).select("lang", "text")

    def cluster(table):
        vectors = [weighted(ngram_counts(texts), idf) for texts in _chunks(table["text"])]
        rows = np.zeros((table.num_rows, FEATURES), np.float32)
        before = np.cumsum([0] + [part.texts for part in vectors])
        for start, part in zip(before, vectors):
            rows[start + part.of.astype(np.int64), part.feature] = part.weight
        rows = rows[rows.any(axis=1)]
        centroids = clustered(rows, clusters) if len(rows) else rows
        limit = float(np.quantile((rows @ centroids.T).max(axis=1), STRAY)) if len(rows) else 0.0
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centroids), pa.string()),
                         "limit": pa.array([limit] * len(centroids), pa.float64()),
                         "centroid": pa.array([row.tobytes() for row in centroids], pa.binary())})

    ship_package(examples.sparkSession)
    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, limit double, centroid binary").toArrow().sort_by("lang")
    centroids = np.frombuffer(b"".join(found["centroid"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return Model(idf, found["lang"].to_pylist(), found["limit"].to_numpy(), centroids)


def identified(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A struct for each row of ``docs``: ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    ``lang`` is the nearest learned language; ``und`` with score 0 for a text that is null or has no letter, or if no
    language was learned. ``rejected`` tells texts less like their language than all but one in a hundred
    examples, and those without one.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        model, languages, scores, rejected = shared.value, [], [], []
        for chunk in _chunks(texts):
            vectors = weighted(ngram_counts(chunk), model.idf)
            known = np.bincount(vectors.of, minlength=vectors.texts).astype(bool) & bool(model.languages)
            near = cosines(vectors, model.centroids) if model.languages else np.zeros((vectors.texts, 1))
            best = near.argmax(axis=1)
            score = np.clip(near[np.arange(len(near)), best].astype(np.float64), 0, 1)
            languages += [model.languages[at] if known[row] else UNKNOWN for row, at in enumerate(best)]
            scores.append(score)
            rejected.append(~known | (score < (model.limits[best] if model.languages else 0)))
        arrays = [pa.array(languages, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])), pa.array(np.concatenate(rejected or [np.zeros(0, bool)]))]
        return pa.StructArray.from_arrays(arrays, names=["lang", "score", "rejected"])

    return identify(F.col(text).cast("string"))
