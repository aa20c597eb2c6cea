"""Languages of a document and the share of each.

A text's character trigrams are taken as drawn from a mixture of languages.
Expectation-maximisation estimates the shares from the likelihood of each
trigram in each language, and the set of languages is the one with the best
likelihood after a penalty for every further language.

The model is the count of every trigram (in a fixed number of hashed cells) in
all labelled training texts, so its size depends on the number of languages
alone.  Letters are compared in lower case; everything else is a gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import blocks, read_table, widened

CELLS = 1 << 16
UNKNOWN = "und"
_BLOCK = 8 << 20
_ROUNDS = 12


@cache
def _letters() -> np.ndarray:
    """By code point: the code of the lower-case letter, or 0."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def trigrams(text: str) -> np.ndarray:
    """Cells of the text's trigrams; empty if it has no letter."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])[:len(codes)]]  # one gap between words
    if not codes.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ codes[2:] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(48)).astype(np.int64)


class LanguageModel:
    """Likelihood of every trigram cell in every language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.01
        self.chance = smooth / smooth.sum(axis=1, keepdims=True)

    def mixture(self, chance: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares by expectation-maximisation, and the log-likelihood."""
        share = np.full(len(chance), 1 / len(chance))
        for _ in range(_ROUNDS if len(chance) > 1 else 0):
            part = share[:, None] * chance
            share = (part / part.sum(axis=0)) @ seen / seen.sum()
        return share, float(np.log(share @ chance) @ seen)

    def predict(self, text: str | None) -> tuple[str, float, list[str], bool]:
        """The main language, its share, all languages of the chosen set, and
        whether the text looks like none of them (no language explains it
        better than chance does)."""
        cells = trigrams(text or "")
        if not len(cells) or not self.languages:
            return UNKNOWN, 0.0, [], True
        cells, seen = np.unique(cells, return_counts=True)
        chance = self.chance[:, cells]
        share, _ = self.mixture(chance, seen)
        order = np.argsort(-share, kind="stable")
        chosen, (_, best) = 1, self.mixture(chance[order[:1]], seen)
        while chosen < len(order):
            _, likely = self.mixture(chance[order[:chosen + 1]], seen)
            if likely - best < 3 * np.log(seen.sum() + 1):
                break
            chosen, best = chosen + 1, likely
        strange = best < -np.log(CELLS) * seen.sum()
        top = order[0]
        return self.languages[top], float(min(1.0, share[top])), [self.languages[i] for i in order[:chosen]], bool(strange)


def learn_languages(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Trigram counts of all rows whose text and language aren't null.  Tasks
    add up their counts before the shuffle; the driver gets one number for each
    language and cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in blocks(batches, "text", _BLOCK):
            for words, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = trigrams(words)
                if name not in total:
                    total[name] = np.zeros(CELLS, np.int64)
                np.add.at(total[name], cells, 1)
        for name, counts in total.items():
            cell = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cell), pa.string()), pa.array(cell),
                                              pa.array(counts[cell])], names=["lang", "cell", "n"])

    known = df.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    rows = (known.mapInArrow(count, "lang string, cell long, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["cell"].to_numpy(int)] = rows["n"]
    return LanguageModel(languages, counts)


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` (``und`` where the text is null or has no
    letter), ``score`` (that language's share, 0 to 1), ``languages`` (the whole
    set) and ``strange`` (no language fits).  Columns of these names are
    replaced.  Only the text decides."""
    df = df.drop("lang_pred", "score", "languages", "strange")
    at = df.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = widened(df, "lang_pred string, score double, languages array<string>, strange boolean")
    names = schema.names

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, _BLOCK):
            found = list(zip(*map(shared.value.predict, batch.column(at).to_pylist())))
            kinds = (pa.string(), pa.float64(), pa.list_(pa.string()), pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found, kinds)], names=names)

    return df.mapInArrow(identify, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its number."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"))
