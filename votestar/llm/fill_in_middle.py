"""Training texts for filling in a middle part.

Two cuts between words part a text into prefix, middle and suffix; the parts are
written in another order, so that a model learns to write the middle last.  One
match of a repeated group keeps the end of every word, which gives the number of
words and the places of both cuts at once.

A word is a run of other characters with the white space before it; white space
at the end of a text is one word of its own.  Which texts are changed, and where
they are cut, depends only on ``seed`` and the key, so repeated keys are cut
alike.  Null texts count as empty.  Empty texts and those that hold a mark stay
as they are; so do all others outside the drawn share.  A null key is drawn like
an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import blocks, read_table, widened

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The regex library holds all repetitions of one match in memory, so a match
# covers so many words at most; the next one goes on where it ended.
WORDS_A_MATCH = 50_000
_WORDS = regex.compile(rf"(?>([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+){{1,{WORDS_A_MATCH}}})")
_BLOCK = 8 << 20
_ADDED = "n_words long, form string, prefix_chars long, middle_chars long, output string"


def word_ends(text: str) -> list[int]:
    """Where each word of ``text`` ends, in code points."""
    ends: list[int] = []
    while (at := ends[-1] if ends else 0) < len(text):
        ends += _WORDS.match(text, at).ends(1)
    return ends


def rearranged(key: str, text: str, seed: int, share: int, suffix_first: int) -> tuple:
    """Number of words, form, characters of prefix and middle, and the new text."""
    ends = [0, *word_ends(text)]
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, drawn, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or drawn % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends) - 1, "plain", None, None, text
    begin, end = sorted((ends[one % len(ends)], ends[other % len(ends)]))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(ends) - 1, form, len(prefix), len(middle), output


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """``df`` with ``output``, the text to train on, and its ``form``: ``plain``,
    ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    them as ``spm``.  ``n_words`` counts the words; ``prefix_chars`` and
    ``middle_chars`` are null for plain texts.  Columns of these names are
    replaced."""
    added = [field.split()[0] for field in _ADDED.split(", ")]
    df = df.drop(*added)
    names, schema = df.columns, widened(df, _ADDED)
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, _BLOCK):
            keys, texts = (batch.column(names.index(c)).to_pylist() for c in (key, text))
            made = [rearranged("" if k is None else str(k), t or "", seed, share, suffix_first) for k, t in zip(keys, texts)]
            columns = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*names, *added])

    return df.mapInArrow(add, schema)


def original(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the
    one rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_words").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(original(), 256).alias("restored_sha256"))
