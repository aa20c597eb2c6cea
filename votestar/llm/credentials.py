"""Credentials in texts, found by one automaton for all rules.

``scan_secrets`` runs every text's UTF-8 bytes once, from the last to the first,
through the automaton of all rules.  It marks where matches start.  From the
leftmost mark of a rule, that rule's own small automaton walks to the match's end,
and marks before that end are passed over.  Only the rule for private keys then
reads on with an expression, because its last line repeats the first one's name.

Null texts count as empty.  Spans are in code points, the end exclusive, and do
not overlap within a kind.  Repeated rows get equal results, and every input
column but those that the scan adds is passed through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.automaton import Automaton, compile_rules
from votestar.llm.common import blocks, read_table, widened

# A private key runs from its first line to the matching last one. If that is
# missing, it ends with its base64 lines: those of 20 characters or more and one
# shorter piece. Line breaks may be escaped, and lines quoted.
_GAP = r"(?:\s|\\[nr]|[\"'>#,])+"
_PRIVATE_KEY = re.compile((
    r"-----BEGIN ((?:[A-Z]+ )?)PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Z][A-Za-z]*-[A-Za-z]+:\s?\S+)*(?:(?:{_GAP}[A-Za-z0-9+/]{{20,}}=*)+(?:{_GAP}[A-Za-z0-9+/]+=*)?)?)").encode())

# kind: the rule, where its length is counted from ("match": its start, "value": the
# end of the shortest match, less one), and the least length; shorter matches are
# dropped. Least lengths aren't written into the rules: several at once would multiply states.
RULES = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+", "value", 6),
    "access": (r"AKIA[A-Z0-9]+", "match", 20),
    "hex": (r"[0-9a-f]+", "match", 24),
    "github": (r"gh[pousr]_[A-Za-z0-9]+", "match", 40),
    "slack": (r"xox[abprs]-[0-9A-Za-z-]+", "match", 15),
    "key": (r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----", "match", 1),
}
# Nearly every text holds short runs of these letters, so marks need the least length here.
_MARKS = {"hex": r"[0-9a-f]{24}"}
BASE = ("assign", "access", "hex")
_BLOCK = 16 << 20


@cache
def _starts() -> Automaton:
    return compile_rules([_MARKS.get(kind, rule) for kind, (rule, *_) in RULES.items()], backward=True)


@cache
def _ends(kind: str) -> Automaton:
    return compile_rules([RULES[kind][0]], anywhere=False)


def _kind_spans(data: np.ndarray, marks: np.ndarray, kind: str) -> Iterator[tuple[int, int]]:
    """Spans of ``kind`` in the bytes ``data``, given the places where matches start."""
    _, counted, least = RULES[kind]
    at = 0
    while at < len(marks):
        start = int(marks[at])
        shortest, end = _ends(kind).longest(data, start)
        if kind == "key":
            end = _PRIVATE_KEY.match(data, start).end()
        if end - (start if counted == "match" else shortest - 1) >= least:
            yield start, end
        at = int(np.searchsorted(marks, end))


def documents_spans(texts: pa.Array, wanted=tuple(RULES)) -> dict[int, list[tuple[str, int, int]]]:
    """Spans (kind, start, end) of the ``wanted`` kinds by row, for the rows that
    hold any; in order of their starts, then of the kinds as listed."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False) + 1)
    data = np.frombuffer(b"\0".join([*(x or b"" for x in texts.cast(pa.binary()).to_pylist()), b""]), np.uint8)
    at, bits = _starts().scan(data[::-1])
    at, bits = len(data) - 1 - at[::-1], bits[::-1]
    rows = np.searchsorted(ends, at, side="right")
    cuts = np.flatnonzero(np.diff(rows, prepend=-1))
    found = {}
    for low, high in zip(cuts, [*cuts[1:], len(rows)]):
        row = int(rows[low])
        begin = int(ends[row - 1]) if row else 0
        own, marks, flags = data[begin:ends[row] - 1], at[low:high] - begin, bits[low:high]
        spans = sorted((start, rank, end) for rank, kind in enumerate(RULES) if kind in wanted
                       for start, end in _kind_spans(own, marks[flags >> rank & 1 > 0], kind))
        if spans:
            place = _code_points(own, {x for start, _, end in spans for x in (start, end)})
            found[row] = [(list(RULES)[rank], place[start], place[end]) for start, rank, end in spans]
    return found


def _code_points(data: np.ndarray, places: set[int]) -> dict[int, int]:
    """The number of code points before each of ``places`` in UTF-8 bytes."""
    found, before, count = {}, 0, 0
    for place in sorted(places):
        count += int(np.count_nonzero(data[before:place] & 0xC0 != 0x80))
        found[place] = count
        before = place
    return found


def scan_secrets(df: DataFrame, text: str = "text", spans: str = "secret_spans", kinds=tuple(RULES)) -> DataFrame:
    """``df`` with a column ``spans``: array of (kind, start, end), empty where
    a text holds no secret of ``kinds``.  A column of that name is replaced."""
    df = df.drop(spans)
    names = df.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in blocks(batches, text, _BLOCK):
            found = documents_spans(batch.column(names.index(text)), kinds)
            column = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found.get(row, [])]
                               for row in range(batch.num_rows)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*names, spans])

    return df.mapInArrow(scan, widened(df, f"`{spans}` array<struct<kind:string,start:int,end:int>>"))


def _joined(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of
    their spans, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE),
                        F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secret_spans")).alias("spans"))


def redact_secrets(df: DataFrame, text: str = "text", kinds=tuple(RULES)) -> DataFrame:
    """``df`` with every secret span (of ``kinds``) of ``text`` replaced by ``[kind]``; spans
    that overlap are replaced together, under the first one's kind."""
    found = scan_secrets(df, text, "_secret_spans", kinds)
    start = {"text": F.lit(""), "at": F.lit(0)}

    def add(done, span):
        fresh = span["start"] >= done["at"]
        begin = F.greatest(span["start"], done["at"])
        between = F.substring(F.col(text), done["at"] + 1, begin - done["at"])
        return F.struct(F.when(fresh, F.concat(done["text"], between, F.lit("["), span["kind"], F.lit("]")))
                        .otherwise(done["text"]).alias("text"),
                        F.greatest(span["end"], done["at"]).alias("at"))

    clean = F.aggregate("_secret_spans", F.struct(*(v.alias(k) for k, v in start.items())), add,
                        lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("_secret_spans") > 0, clean).otherwise(F.col(text))) \
        .drop("_secret_spans")
