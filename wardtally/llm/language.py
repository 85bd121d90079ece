"""Language of documents by hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 1024
# Letters share this many random vectors; row 0 stands for all that is no letter.
ROWS = 2048


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, list[np.ndarray]]:
    """Row of each code point, and the letter vectors as seen at the three places of a trigram."""
    rows = np.array([1 + c % (ROWS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], np.int16)
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (ROWS, DIMENSIONS))
    return rows, [np.roll(vectors, shift, axis=1) for shift in range(3)]


def profile(text: str | None) -> np.ndarray | None:
    """Unit vector of a whole text; None where it has no letter.

    A letter's random vector is permuted once for each place in the trigram,
    the three are bound by multiplication, and all trigrams are added up.
    """
    rows, places = _letters()
    code = rows[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    if not code.any():
        return None
    code = np.concatenate(([0], code, [0])).astype(np.int64)
    code = code[np.append(True, (code[1:] != 0) | (code[:-1] != 0))]
    grams, counts = np.unique(code[:-2] << 22 | code[1:-1] << 11 | code[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(grams), 4096):
        g = grams[i:i + 4096]
        bound = places[0][g >> 22] * places[1][g >> 11 & 2047] * places[2][g & 2047]
        total += counts[i:i + 4096].astype(np.float32) @ bound.astype(np.float32)
    norm = np.linalg.norm(total)
    return total / norm if norm else total


def learn_prototypes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     rows: int = 4000) -> dict[str, np.ndarray]:
    """One prototype per language: the sum of the profiles of its documents.

    About ``rows`` documents of each language are learnt from, those with the
    lowest hash of their id, and all of a language that has no more.  Rows
    without id, language or letters teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(id_col), F.lit(1 << 31)).alias("draw"))
    sizes = labelled.groupBy(F.col("lang").alias("of")).agg((F.lit(float(rows << 31)) / F.count("*")).alias("bound"))

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (vector := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         ["lang", "total"])

    parts = (labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where("draw < bound").select("lang", "text")
             .mapInArrow(bundle, "lang string, total array<double>"))
    # The tasks' sums are added up on the executors, so one vector per language reaches the driver.
    added = (parts.select("lang", F.posexplode("total").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("total")))
    sums = {r.lang: np.array(r.total) for r in added.collect()}
    return {lang: total / np.linalg.norm(total) for lang, total in sorted(sums.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language of every whole document: ``id_col``, ``lang_pred`` and its cosine ``score`` (0 to 1).

    Null texts, texts without a letter and all texts where no prototype is
    given are ``und`` with score 0.  Ties go to the first language by name;
    repeated rows are returned again.
    """
    names = [*prototypes, UNDETERMINED]
    known = np.stack(list(prototypes.values())).astype(np.float32) if prototypes else None

    def predict(batches):
        for batch in batches:
            best, scores = [], []
            for text in batch.column(1).to_pylist():
                vector = profile(text) if known is not None else None
                cosines = known @ vector if vector is not None else np.zeros(1)
                best.append(names[int(cosines.argmax()) if vector is not None else -1])
                scores.append(min(1.0, max(0.0, float(cosines.max()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
