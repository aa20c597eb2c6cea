"""Training sequences of a fixed length, cut at good places.

Documents keep their order.  Their ids form one stream, and dynamic
programming chooses where to cut it into windows so that padding plus a
penalty for each cut is least: a cut between documents is free, one between
sentences costs a little, one inside a sentence more.  The best predecessor of
each place is the least in a sliding window, kept in a monotone queue, so the
time is linear in the number of places.

Every block of documents is packed on its own, which keeps tasks independent;
only a block's last sequence may be far from full.  Null texts count as empty:
such a document has its end mark alone.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from votestar.llm.byte_bpe import SPLIT, TextEncoder
from votestar.llm.common import blocks, read_table

END = 1
SENTENCE_CUT, OTHER_CUT = 8, 64
_BLOCK = 16 << 20
PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@cache
def _tokenizer(path: str) -> tuple[TextEncoder, np.ndarray]:
    """Encoder of a byte-level BPE file of the tokenizers library, and which
    ids end a sentence.  Ids rise in merge order, so they serve as ranks."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {token["id"] for token in told.get("added_tokens", [])}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): number
             for token, number in told["model"]["vocab"].items() if number not in special}
    coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ends = np.zeros(max(ranks.values()) + 1, bool)
    ends[[number for token, number in ranks.items() if token.strip()[-1:] in b".!?" or b"\n" in token]] = True
    return TextEncoder(coder.encode_ordinary, 100_000), ends


def best_cuts(places: np.ndarray, penalties: np.ndarray, width: int) -> np.ndarray:
    """Window bounds among ``places`` (rising, from 0 to the stream's length, no
    gap above ``width``) for which padding plus penalties is least."""
    at, cost = places.tolist(), penalties.tolist()
    came = [0] * len(at)
    queue = deque([(0, 0)])  # (cost of the best cuts up to a place plus the place, its number), rising
    for place in range(1, len(at)):
        here = at[place]
        while at[queue[0][1]] < here - width:
            queue.popleft()
        best, came[place] = queue[0]
        value = best + width + cost[place]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place))
    cuts, place = [], len(at) - 1
    while place:
        cuts.append(at[place])
        place = came[place]
    return np.array([0, *reversed(cuts)])


def pack_block(ids: list[bytes], ends: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Pieces of the documents ``ids`` in order, with their document's row."""
    lengths = np.array([len(x) // 4 for x in ids], np.int64)
    data = b"".join(ids)
    stream = np.frombuffer(data, "<u4")
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    penalty = np.where(ends[stream], SENTENCE_CUT, 0)
    penalty[bounds[1:] - 1] = -1
    places = np.concatenate([[0], np.flatnonzero(penalty) + 1])
    cost = np.maximum(penalty[places - 1], 0)
    # Where no sentence ends for long, every sixteenth part of a window will do.
    gaps = np.flatnonzero(np.diff(places) > width // 16)
    if len(gaps):
        extra = np.concatenate([np.arange(places[g] + width // 16, places[g + 1], max(1, width // 16)) for g in gaps])
        places, order = np.unique(np.concatenate([places, extra]), return_index=True)
        cost = np.concatenate([cost, np.full(len(extra), OTHER_CUT)])[order]
    cuts = best_cuts(places, cost, width)
    begin = np.union1d(cuts, bounds)
    begin, end = begin[:-1], begin[1:]
    doc = np.searchsorted(bounds, begin, side="right") - 1
    window = np.searchsorted(cuts, begin, side="right") - 1
    view = memoryview(data)
    return {"row": doc, "start": begin - bounds[doc], "length": end - begin,
            "ids_crc32": np.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist())], np.int64),
            "doc_tokens": lengths[doc], "sequence_id": window, "offset": begin - cuts[window]}


def pack_documents(df: DataFrame, tokenizer: str, text: str = "text", width: int = 2048) -> DataFrame:
    """One row per piece: the columns of ``df`` except ``text``, then where the
    piece starts in its document, its length and checksum, the document's
    number of ids, the sequence and the piece's place there.  ``tokenizer`` is
    the path of the tokenizer's JSON file, the same on every machine.  Columns
    of ``df`` that have the name of an added one are dropped."""
    added = [x.split()[0] for x in PIECES.split(", ")]
    kept = [c for c in df.columns if c != text and c not in added]
    df = df.select(*kept, text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = _tokenizer(tokenizer)
        end = END.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 36
        for batch in blocks(batches, text, _BLOCK):
            pieces = pack_block([encoder.ids(x or "") + end for x in batch.column(len(kept)).to_pylist()], ends, width)
            rows = pa.array(pieces.pop("row"))
            pieces["sequence_id"] += first
            first = int(pieces["sequence_id"].max()) + 1
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns[:-1]), *map(pa.array, pieces.values())],
                                             names=[*kept, *pieces])

    return df.mapInArrow(pack, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema[:-1]), PIECES]))


def document_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
