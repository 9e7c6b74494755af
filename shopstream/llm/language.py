"""Language identification by a string kernel.

Two texts are as similar as the share of character n-grams of one to four bytes that both
contain, whatever their counts (a blended-spectrum presence kernel, normalised).  A
bounded sample of labelled texts gives the landmarks of a Nyström approximation and the
rows of a one-versus-rest kernel ridge regression.  The kernel is an inner product of
presence vectors, so landmarks and regression fold into one matrix, and whole batches
are scored by one product.

The scores of all languages sum to about 1 for any text, so they only tell languages
apart.  Whether a text is in the found language at all shows in its mean similarity to
that language's sample, compared with what held-out texts of the same size have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.samples import least_hashed
from shopstream.llm.text_arrays import flat, slices

LONGEST_GRAM = 4
GRAM_BITS = 15
TRAINING_TEXTS = 3000
TRAINING_CHARS = 20_000
LANDMARKS = 300
RIDGE = 1e-3
#: Texts whose vectors are made at once while learning.
BLOCK = 32
#: Starts of so many characters show how similar short texts are.
STARTS = (8, 32, 128, 512)
#: A text less similar to its language than this share of the held-out median is in another one.
LEAST_TYPICAL = 0.5
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def presence(column: pa.Array) -> np.ndarray:
    """Unit vectors of which n-grams occur in each text; those of one hash share a place."""
    data, offsets = flat(column)
    found = np.zeros((len(column), 1 << GRAM_BITS), np.float32)
    row = np.repeat(np.arange(len(column)) << GRAM_BITS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    gram = np.zeros(len(data), np.uint32)
    letters = _LOWER[data]
    for size in range(1, LONGEST_GRAM + 1):
        gram[: len(data) - size + 1] |= letters[size - 1 :] << np.uint32(8 * (size - 1))
        whole = left >= size
        place = ((gram[whole] + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
        found.ravel()[row[whole] + place] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def _commonness(similarity: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary logarithm of each text's number of n-grams, and the mean share of the sample that has one of them."""
    size = np.maximum((found > 0).sum(1), 1)
    return np.log2(size), similarity / np.sqrt(size)


@dataclass(frozen=True)
class LanguageModel:
    """Language names and, per language, a column of weights over the presence vector.

    ``means`` has each language's mean presence vector as a column, and ``usual`` the median
    commonness of held-out texts by the binary logarithm of their size, 0 if not known.
    """

    names: list[str]
    weights: np.ndarray
    offset: np.ndarray
    means: np.ndarray
    usual: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's score for each language, from 0 to 1."""
        return np.clip(presence(column) @ self.weights + self.offset, 0, 1)

    def known(self, column: pa.Array) -> np.ndarray:
        """Whether each text has a letter and is like the texts of the language that it scores best for."""
        found = presence(column)
        best = (found @ self.weights + self.offset).argmax(1)
        size, common = _commonness((found @ self.means)[np.arange(len(best)), best], found)
        usual = np.array([np.interp(x, np.arange(len(self.usual)), self.usual[:, b]) for x, b in zip(size, best, strict=True)])
        return _lettered(column) & (common >= LEAST_TYPICAL * usual)


def _lettered(column: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, x or "")) for x in column.to_pylist()], bool)


def _usual_commonness(texts: list[str], total: np.ndarray) -> np.ndarray:
    """Median commonness by size; each text is held out from ``total``, the sum of all texts' presence vectors."""
    sizes, values = [], []
    for i in range(0, len(texts) if len(texts) > 1 else 0, BLOCK):
        part = texts[i : i + BLOCK]
        whole = presence(pa.array(part, pa.large_string()))
        for most in (*STARTS, None):
            found = presence(pa.array([x[:most] for x in part], pa.large_string()))
            size, common = _commonness((found @ total - (found * whole).sum(1)) / (len(texts) - 1), found)
            sizes.append(size)
            values.append(common)
    if not sizes:
        return np.zeros(GRAM_BITS + 1)
    near, value = np.rint(np.concatenate(sizes)).astype(int), np.concatenate(values)
    at = np.unique(near)
    return np.interp(np.arange(GRAM_BITS + 1), at, [np.median(value[near == x]) for x in at])


def fit_language_model(docs: DataFrame, most: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on at most ``most`` labelled texts, taken whole, of at most ``TRAINING_CHARS`` characters.

    ``docs`` needs ``text`` and ``lang``; rows that lack either don't count.  The sample is
    the distinct texts of least hashes, so it doesn't depend on the order of rows, with an
    equal share for each language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, TRAINING_CHARS))
    rows = least_hashed(known.select(F.col("lang").alias("label"), F.xxhash64("text").alias("draw"), "text"), most).collect()
    rows.sort(key=lambda r: (r["draw"], r["label"]))
    names = sorted({r["label"] for r in rows})
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1 << GRAM_BITS, 1), np.float32), np.ones(1, np.float32), np.zeros((1 << GRAM_BITS, 1), np.float32), np.zeros((GRAM_BITS + 1, 1)))
    texts = pa.array([r["text"] for r in rows], pa.large_string())
    # Only the landmarks' vectors are held, in single precision; all else is their products with a few texts at a time.
    landmarks = np.concatenate([presence(texts[i : i + BLOCK]) for i in range(0, min(len(texts), LANDMARKS), BLOCK)])[:LANDMARKS]
    similar = np.concatenate([presence(texts[i : i + BLOCK]) @ landmarks.T for i in range(0, len(texts), BLOCK)]).astype(np.float64)
    values, vectors = np.linalg.eigh(similar[: len(landmarks)])
    useful = values > 1e-5 * values[-1]
    to_space = vectors[:, useful] / np.sqrt(values[useful])
    z = similar @ to_space
    target = np.array([[r["label"] == name for name in names] for r in rows], np.float64)
    centre, mean = z.mean(0), target.mean(0)
    solved = np.linalg.solve((z - centre).T @ (z - centre) + RIDGE * len(rows) * np.eye(z.shape[1]), (z - centre).T @ (target - mean))
    means, usual = [], []
    for name in names:
        own = [r["text"] for r in rows if r["label"] == name]
        total = sum(presence(pa.array(own[i : i + BLOCK], pa.large_string())).sum(0) for i in range(0, len(own), BLOCK))
        means.append(total / len(own))
        usual.append(_usual_commonness(own, total))
    return LanguageModel(names, landmarks.T @ (to_space @ solved).astype(np.float32), (mean - centre @ solved).astype(np.float32), np.stack(means, 1), np.stack(usual, 1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` (0 to 1) for each row, from the whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text that is null
    or holds no letter is ``UNDETERMINED`` with score 0.  Ties go to the first language by
    name.  Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (x.slice(i, 128) for x in slices(batch, "text", 1 << 20) for i in range(0, len(x), 128)):
                scores = shared.value.score(part.column(1))
                best = scores.argmax(1)
                lettered = _lettered(part.column(1))
                names = [shared.value.names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.where(lettered, scores.max(1), 0).astype(np.float64))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a language of ``model``.

    Each row is judged by itself, so null and repeated ids make no difference.  Texts that
    are null or hold no letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in (x.slice(i, 128) for x in slices(batch, "text", 1 << 20) for i in range(0, len(x), 128)):
                yield part.filter(pa.array(shared.value.known(part.column(at))))

    return docs.mapInArrow(run, docs.schema)
