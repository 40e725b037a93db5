"""Packing of tokenized documents into sequences of bounded length, in their order and with little padding.

The tokens of consecutive documents form one stream. Dynamic programming picks the cuts in it: every window has at
most ``LENGTH`` tokens, windows should end with a document or at least with a sentence, and padding should be rare.
The best window before each possible cut comes from a queue whose costs only rise, so the work stays linear.
Each task packs the documents it reads and never waits for others, so nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from jobsift.llm.tokens import default_tokenizer, encoder
from jobsift.tables import read_table

LENGTH = 1024
# What a cut costs, in tokens of padding, besides the padding: inside a document after a sentence, or anywhere else.
SENTENCE_CUT, HARD_CUT = 4, 64
# What a window costs in itself, so that short ones are not strewn in.
WINDOW_COST = 8
# Tokens that are packed at a time; the last window of such a part is left over for the next one.
PART = 1 << 18
END_ID = 0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "padding long")


def padding(tokens: int, length: int = LENGTH) -> int:
    """Padding behind a sequence; one whose length is a power of two needs none."""
    return 0 if tokens & (tokens - 1) == 0 else length - tokens


def possible_cuts(closes: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, from 0 to its end, and what each costs.

    ``closes`` tells which tokens end a sentence, ``ends`` where documents end. Where neither happens for a whole
    window, cuts are allowed at every ``length`` tokens.
    """
    cost = np.full(len(closes) + 1, -1, np.int64)
    cost[1:][closes] = SENTENCE_CUT
    cost[0] = cost[-1] = 0
    cost[ends] = 0
    places = np.flatnonzero(cost >= 0)
    for place, gap in zip(places[:-1][np.diff(places) > length], np.diff(places)[np.diff(places) > length]):
        cost[np.arange(place + length, place + gap, length)] = HARD_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cheapest cuts, as numbers in ``places``, from the first to the last place."""
    at, cost = places.tolist(), costs.tolist()
    number = {place: i for i, place in enumerate(at)}
    exact = [1 << k for k in range(length.bit_length()) if 1 << k <= length]
    total, before = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # (cost before the window plus its start, its number)
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0][1]] < end - length:
            queue.popleft()
        key, i = queue[0]
        best = key + length - end
        for tokens in exact:
            k = number.get(end - tokens)
            if k is not None and total[k] < best:
                best, i = total[k], k
        total[j], before[j] = best = best + cost[j] + WINDOW_COST, i
        key = best[0] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


class Packer:
    """Takes documents one batch after the other and gives the pieces of finished sequences."""

    def __init__(self, definition: str, first_sequence: int, length: int = LENGTH):
        self.encoder, self.length, self.sequence = encoder(definition), length, first_sequence
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple] = []  # (doc_id, all its tokens, those already packed)
        self.size = 0

    def add(self, doc_ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Take documents (null text: empty) and pack whenever a part is full."""
        for a in range(0, len(texts), 64):
            ids, offsets = self.encoder.encode([t or "" for t in texts[a: a + 64]])
            for doc_id, b, e in zip(doc_ids[a: a + 64], offsets[:-1].tolist(), offsets[1:].tolist()):
                self.ids += [ids[b:e], np.array([END_ID], np.uint32)]
                self.docs.append((doc_id, e - b + 1, 0))
                self.size += e - b + 1
            if self.size >= PART:
                yield self.pack(last=False)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all finished sequences; unless this is the last call, the final window stays for the next."""
        stream = np.concatenate(self.ids) if self.ids else np.empty(0, np.uint32)
        left = np.array([whole - packed for _, whole, packed in self.docs], np.int64)
        ends = np.cumsum(left)
        starts = ends - left
        places, costs = possible_cuts(self.encoder.closes[stream], ends, self.length)
        cuts = places[best_cuts(places, costs, self.length)] if len(stream) else np.zeros(1, np.int64)
        if not last:
            cuts = cuts[:-1]
        borders = np.union1d(cuts, starts[starts < cuts[-1]])
        begin, stop = borders[:-1], borders[1:]
        doc = np.searchsorted(starts, begin, "right") - 1
        window = np.searchsorted(cuts, begin, "right") - 1
        raw = stream.astype("<u4").tobytes()
        packed = np.array([p for _, _, p in self.docs], np.int64)
        pad = np.array([padding(n, self.length) for n in np.diff(cuts).tolist()], np.int64)
        columns = [
            pa.array([self.docs[d][0] for d in doc], pa.int64()), begin - starts[doc] + packed[doc], stop - begin,
            np.array([crc32(raw[4 * a: 4 * b]) for a, b in zip(begin.tolist(), stop.tolist())], np.int64),
            np.array([self.docs[d][1] for d in doc], np.int64), self.sequence + window, begin - cuts[window],
            pad[window]]
        self.sequence += len(cuts) - 1
        done = int(cuts[-1])
        keep = int(np.searchsorted(ends, done, "right"))
        self.docs = [(d, whole, whole - int(ends[keep + k]) + max(done, int(starts[keep + k])))
                     for k, (d, whole, _) in enumerate(self.docs[keep:])]
        self.ids = [stream[done:]]
        self.size = len(stream) - done
        names = [part.split()[0] for part in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pack doc_id and text into sequences of at most ``length`` tokens; one row for each piece of a document.

    ``tokenizer`` is the JSON file of a byte-level tokenizer (default: the one in TOKENIZER_DIR); only the driver
    reads it. Every document ends with id 0, so an empty or missing text is one token. Sequence ids are unique, and
    documents stay in the order in which each task reads them. Repeated rows are packed as often as they occur.
    """
    definition = Path(tokenizer or default_tokenizer()).read_text()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(definition, TaskContext.get().partitionId() << 40, length)
        for batch in batches:
            yield from packer.add(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        yield packer.pack(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
