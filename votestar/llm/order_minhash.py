"""Document fingerprints whose likeness falls with the edit distance.

Order MinHash: the k-mers of a text (here of ``K`` neighbouring words) are
numbered by occurrence, so that repeats stay distinct.  For each component the
two least of them under that component's order are chosen, put back in text
order and hashed together.  Texts that share k-mers in another order therefore
differ, which plain MinHash can't tell.

The orders are rotations of one order by hash value: component c starts at c/M
of the hash range and wraps around.  So one sort serves them all, and short
texts fill every component too.

Letters of scripts that put no spaces between words count as words of their own,
and so do those of runs longer than any word, so that k-mers are the same again
behind an edit.

Everything is built-in column functions.  Null texts count as empty; a text
without k-mers has a fingerprint of its own kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import read_table, stored
from votestar.operators.keys import assign_dense_ids

K = 3
TUPLE = 2  # k-mers of a component
COMPONENTS = 64
LONGEST = 64  # letters of a word
DIGITS = 4  # hexadecimal digits of a component
# Thai to Myanmar, Khmer, Tai and Balinese, Chinese and Japanese (without Hangul), Javanese, wide forms.
_UNSPACED = (r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}\x{2E80}-\x{312F}\x{3190}-\x{A4CF}"
             r"\x{A980}-\x{A9FF}\x{AA60}-\x{AADF}\x{F900}-\x{FAFF}\x{FF00}-\x{FF9F}\x{1AFF0}-\x{1B16F}\x{20000}-\x{3FFFF}")
_LETTER = rf"[^\s{_UNSPACED}]"
_WORD = rf"(?<!{_LETTER}){_LETTER}{{1,{LONGEST}}}+(?!{_LETTER})|\S"
# A k-mer is one long: 32 bits of hash above 31 bits of position (no text has more words).
_PLACE_BITS = 31


def _hash_bits(value: Column) -> Column:
    return F.shiftright(value, _PLACE_BITS)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: ``COMPONENTS`` groups of hexadecimal digits."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    place_mask = F.lit((1 << _PLACE_BITS) - 1).cast("long")
    pack = lambda value, place: F.shiftleft(F.shiftrightunsigned(value, 32), _PLACE_BITS).bitwiseOR(place)

    def kmers(hashed: Column) -> Column:
        return F.sort_array(F.transform(hashed, lambda w, i: pack(
            F.xxhash64(w, *(F.get(hashed, i + j) for j in range(1, K))), i.cast("long"))))

    same = lambda found, i: _hash_bits(F.get(found, i - 1)) == _hash_bits(F.get(found, i))

    def occurrences(found: Column) -> Column:
        """Equal k-mers lie together and in text order: one behind n others gets n in its hash, the first stays."""
        first = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | ~same(found, i))
        run = lambda at, end: F.transform(F.slice(found, at + 1, end - at), lambda x, n: F.when(n == 0, x).otherwise(
            pack(F.xxhash64(_hash_bits(x), n), x.bitwiseAND(place_mask))))
        numbered = F.sort_array(F.flatten(_once(first, lambda starts: F.transform(
            starts, lambda at, i: run(at, F.coalesce(F.get(starts, i + 1), F.size(found)))))))
        return F.when(F.size(F.filter(found, lambda x, i: (i > 0) & same(found, i))) > 0, numbered).otherwise(found)

    # Only the first TUPLE k-mers of each of the M ranges can be among the least of any order.
    part = lambda x: F.shiftright(x, _PLACE_BITS + 32 - COMPONENTS.bit_length() + 1)
    least = lambda found: F.filter(found, lambda x, i: (i < TUPLE) | (part(F.get(found, i - TUPLE)) != part(x)))

    def component(c: Column, around: Column, parts: Column) -> Column:
        at = F.array_position(parts, c.cast("long"))
        at = F.when(at > 0, at).otherwise(F.size(F.filter(parts, lambda p: p < c)) + 1).cast("int")
        place = lambda x: x.bitwiseAND(place_mask)

        def in_order(two: Column) -> Column:
            one, other = F.get(two, 0), F.get(two, 1)
            return F.when(place(one) <= place(other), F.xxhash64(c, _hash_bits(one), _hash_bits(other))) \
                .otherwise(F.xxhash64(c, _hash_bits(other), _hash_bits(one)))

        return F.substring(F.hex(_once(F.slice(around, at, TUPLE), in_order).bitwiseOR(F.lit(-1 << 63))), -DIGITS, DIGITS)

    components = lambda chosen: _once(F.concat(chosen, F.slice(chosen, 1, TUPLE)), lambda around: _once(
        F.transform(chosen, part), lambda parts: F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), lambda c: component(c, around, parts)), "")))

    value = F.transform(words, lambda w: F.xxhash64(w))
    for step in (kmers, occurrences, least, components):
        value = _once(value, step)
    return F.lower(value)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal components of two fingerprints, 0 to 1."""
    part = lambda value, i: F.substring(value, i * DIGITS + 1, F.lit(DIGITS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)),
                           lambda i: part(one, i) == part(other, i))) / F.lit(float(COMPONENTS))


def with_next(docs: DataFrame, key: str, text: str, share: Column, carried: list[str]) -> DataFrame:
    """``docs`` with the next document's first ``share`` code points of ``text``
    (worked out from a document's own row: ``_chars`` is its length) as
    ``next_text``, and its columns ``carried`` as ``next_<name>``.

    Next is the document with the next smaller ``key``, then that with the
    greatest; nulls come last.  Rows equal in key and text are one document.
    Only keys are sorted as a whole; texts move to their own key and, cut, once
    more to the document before."""
    docs = docs.withColumn("_text", F.xxhash64(text))
    places = stored(assign_dense_ids(
        docs.select(F.col(key).alias("_key"), "_text", F.length(text).alias("_chars")).distinct(),
        [F.col("_key").desc_nulls_last(), "_text"], "_place"), "places")
    count = places.count()
    before = places.select((F.col("_place") % max(count, 1) + 1).alias("_place"), F.col("_key").alias("_to_key"),
                           F.col("_text").alias("_to_text"), share.alias("_share"))
    moves = places.select("_place", "_key", F.col("_text").alias("_from")).join(before, "_place").drop("_place")
    # Keys may be null, which no join matches; a number and a flag stand for them.
    same = lambda key: (F.coalesce(key, F.lit(0)), key.isNull())
    # Both joins below read these rows by the same columns, so that texts and what
    # was worked out from them are made and dealt out once.
    hold = docs.select(*(c.alias(n) for c, n in zip(same(F.col(key)), ("_id", "_null"))),
                       *(c for c in docs.columns if c != key))
    moves = moves.select(*(c.alias(n) for c, n in zip(same(F.col("_key")), ("_id", "_null"))), F.col("_from").alias("_text"),
                         *(c.alias(n) for c, n in zip(same(F.col("_to_key")), ("_to_id", "_to_null"))), "_to_text", "_share")
    sent = (hold.join(moves, ["_id", "_null", "_text"])
            .select(F.col("_to_id").alias("_id"), F.col("_to_null").alias("_null"), F.col("_to_text").alias("_text"),
                    F.substring(F.col(text), F.lit(1), F.col("_share")).alias("next_text"),
                    *(F.col(c).alias(f"next_{c}") for c in carried))
            .dropDuplicates(["_id", "_null", "_text"]))
    return (hold.join(sent, ["_id", "_null", "_text"])
            .withColumn(key, F.when(~F.col("_null"), F.col("_id"))).drop("_id", "_null", "_text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last half
    replaced by the start of the next document, and how alike they are."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.col("next_text"))
    both = with_next(docs, "doc_id", "text", F.floor(F.col("_chars") / 2).cast("int"), ["fingerprint"])
    both = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
                       "fingerprint", "next_fingerprint")
    return (both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
