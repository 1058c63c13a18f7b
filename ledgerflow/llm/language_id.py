"""Language of a text by hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: each letter's vector is rotated by its place and the three are
multiplied. The sum of all bound vectors is the profile of a text; summed over
the texts of a language, it is that language's prototype. A text gets the
language whose prototype has the largest cosine with its profile.

Because a profile is a sum over letter triples, its product with the prototypes
is a sum too. The products of each triple with each prototype are tabulated
once, which makes prediction a look-up per letter.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import ship_package

DIMENSIONS = 1024
SYMBOLS = 64            # 0 stands for everything between words, 1 to 26 for a to z, the rest for other letters
TEXTS_PER_LANGUAGE = 5000
UNKNOWN = "und"
LEAST_LIKENESS = 0.08   # of a long text to its own language, before chance
CHANCE = DIMENSIONS ** -0.5  # by which a cosine may be too small by chance alone
FULL_LENGTH = 300       # characters from which on a text's likeness to its own language grows little


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


def triples(text: str) -> np.ndarray:
    """Numbers of the letter triples of a text; none if it has no letter."""
    symbols = _symbol_table()[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
    letters = symbols != 0
    if not letters.any():
        return np.empty(0, np.int32)
    keep = letters.copy()
    keep[1:] |= letters[:-1]   # one symbol between words, however long the gap
    keep[0] = True
    s = symbols[keep].astype(np.int32)
    return (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(1).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def bound_vectors(numbers: np.ndarray) -> np.ndarray:
    letters = _letter_vectors()
    first, second, third = numbers // SYMBOLS ** 2, numbers // SYMBOLS % SYMBOLS, numbers % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def _profiles(batches):
    """Summed profiles per batch and language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            numbers, counts = np.unique(np.concatenate([triples(t) for t in texts]), return_counts=True)
            if len(numbers):
                total = sum(counts[k:k + 4096] @ bound_vectors(numbers[k:k + 4096]).astype(np.float64)
                            for k in range(0, len(numbers), 4096))
                yield pd.DataFrame({"lang": [lang], "profile": [total]})


def learn_prototypes(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit prototype of each language, from about ``texts_per_language`` texts each.

    ``labelled`` has doc_id, text and lang. Rows without text or lang are left
    out. What reaches the driver has one number per language and dimension.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    rates = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, texts_per_language / n)))])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 11) / F.lit(float(1 << 53))
    sums = (labelled.where(draw < rates[F.col("lang")]).select("lang", "text")
            .mapInPandas(_profiles, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x")))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["x"]
    return {lang: p / np.linalg.norm(p) for lang, p in sorted(prototypes.items()) if p.any()}


def likeness_table(prototypes: dict[str, np.ndarray]) -> np.ndarray:
    """Product of every letter triple's vector with every prototype."""
    matrix = np.array(list(prototypes.values()), np.float32).T
    step = SYMBOLS ** 2
    return np.concatenate([bound_vectors(np.arange(k, k + step)).astype(np.float32) @ matrix
                           for k in range(0, SYMBOLS ** 3, step)])


def predict(text: str | None, names: list[str], table: np.ndarray) -> tuple[str, float]:
    numbers = triples(text) if text else np.empty(0, np.int32)
    if not len(numbers) or not names:
        return UNKNOWN, 0.0
    numbers, counts = np.unique(numbers, return_counts=True)
    products = counts @ table[numbers]
    best = int(np.argmax(products))
    # Bound vectors are nearly orthogonal, so the profile's length follows from the counts.
    length = np.sqrt(DIMENSIONS * float(counts @ counts))
    return names[best], float(min(1.0, max(0.0, products[best] / length)))


def predictor(spark, prototypes: dict[str, np.ndarray]):
    """Column function from text to (lang_pred, score)."""
    ship_package(spark)
    names = list(prototypes)
    shared = spark.sparkContext.broadcast(likeness_table(prototypes) if names else None)

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def language(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, names, shared.value) for t in text], columns=["lang_pred", "score"])

    return language


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language per document: doc_id, held_out, lang_pred, score (cosine, 0 to 1).

    Learns from ``text`` and ``lang`` of the documents that aren't held out.
    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no row is labelled. Rows without doc_id are learned from.
    """
    ship_package(docs.sparkSession)
    language = predictor(docs.sparkSession, learn_prototypes(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), language("text").alias("p")).select("doc_id", "held_out", "p.*")


def keep_known_languages(docs: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """The documents written in a learned language.

    Texts without letters go, and texts whose profile is like no prototype. The
    likeness of a text to its own language grows with its length n as
    sqrt(n / (n + FULL_LENGTH)), and so does the likeness that is asked of it, less
    what chance may take away.
    Expects doc_id, text and lang; all columns are kept, lang as it was.
    """
    ship_package(docs.sparkSession)
    language = predictor(docs.sparkSession, learn_prototypes(docs.where(~held_out())))
    judged = docs.select(F.struct("*").alias("row"), language("text").alias("p"))
    length = F.length("row.text")
    return judged.where((F.col("p.lang_pred") != UNKNOWN) & (
        F.col("p.score") >= least * F.sqrt(length / (length + FULL_LENGTH)) - CHANCE)).select("row.*")
