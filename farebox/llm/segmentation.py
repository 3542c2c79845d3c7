"""The best few ways to cut texts into pieces of a SentencePiece vocabulary.

A text's pieces form a lattice. Viterbi scores from the left say exactly how
well any point can be reached, which makes them a perfect guide for an A*
search from the right: complete segmentations come out best first.

No piece reaches past the end of a word, so the lattice falls apart at word
starts and each distinct word is searched once. A text's second-best, third
and further segmentations differ from its best only in the few words whose own
next choice costs least, so only those words are searched deeper.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.words import text_slices

SPACE = "\u2581"
#: Chunks that a worker remembers between batches before it starts afresh.
REMEMBERED_CHUNKS = 700_000
MISSING = object()
#: Characters over which the pieces that begin a stretch are remembered.
WINDOW = 4
_LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: Ways to cut a text where no piece can lie, finest first: at word starts and
#: between Latin letters and other characters, at word starts, or nowhere.
CHUNKS = [re.compile(x) for x in (
    rf"{SPACE}*(?:[{_LATIN}]+|[^{SPACE}{_LATIN}]+)|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")]

RESULT = ("doc_id long, ids array<int>, score double, decodes boolean,"
          " others array<struct<score:double,changes:array<struct<start:int,end:int,ids:array<int>>>>>")


class PieceLattice:
    """Pieces of a vocabulary with log-probabilities, and the search over them.

    Unigram vocabularies bring their own scores. Those of merge-based ones are
    only an order, from which Zipf's law gives the probabilities. Characters
    without a piece are spelt as bytes.
    """

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        total = math.log(sum(1 / (i + 10) for i in range(len(model.pieces))))
        unigram = model.trainer_spec.model_type == model.trainer_spec.UNIGRAM
        self.names = [x.piece for x in model.pieces]
        self.bytes = {int(x.piece[1:-1], 16): i for i, x in enumerate(model.pieces) if x.type == x.BYTE}
        self.unknown = next(i for i, x in enumerate(model.pieces) if x.type == x.UNKNOWN)
        usual = {x.piece: (x.score if unigram else -math.log(i + 10) - total, i)
                 for i, x in enumerate(model.pieces) if x.type in (x.NORMAL, x.USER_DEFINED)}
        self.byte_score = min(score for score, _ in usual.values()) - 1
        #: Every beginning of a piece; those that are no piece themselves have None.
        self.pieces = {x[:i]: None for x in usual for i in range(1, len(x))} | usual
        self.forget()
        self.chunk = next(x for x in CHUNKS if all(map(x.fullmatch, usual)))
        self.spelt = {i: x.encode() for i, x in enumerate(self.names)}
        self.spelt |= {i: bytes([x]) for x, i in self.bytes.items()}

    def forget(self) -> None:
        """Start afresh with no chunk remembered."""
        #: The number of each remembered chunk, and by number what ``learn`` found.
        self.remembered: dict[str, int] = {}
        self.scores, self.losses, self.coded = array("d"), array("d"), []
        #: By the next few characters: the pieces that begin there, and whether longer ones may.
        self.ahead: dict[str, tuple[list[tuple[int, float, tuple]], bool]] = {}
        #: Remembered chunks whose ids stand for another text.
        self.unfaithful: set[str] = set()

    def best(self, chunk: str, count: int) -> list[tuple[float, list[int]]]:
        """The ``count`` best segmentations of a chunk, as score and piece ids.

        A place is passed at most ``count`` times, because paths come up best
        first and all of them go on from it in the same ways. So equally good
        ways through repeated letters do not multiply.
        """
        size, pieces = len(chunk), self.pieces
        reach = [0.0] + [-math.inf] * size
        arriving: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = reach[start]
            for end in range(start + 1, size + 1):
                name = chunk[start:end]
                if name not in pieces:
                    break
                if found := pieces[name]:
                    score = found[0]
                    arriving[end].append((start, score, found[1:]))
                    if here + score > reach[end]:
                        reach[end] = here + score
            if not pieces.get(chunk[start]):
                score, *ids = self.spell(chunk[start])
                arriving[start + 1].append((start, score, ids))
                reach[start + 1] = max(reach[start + 1], here + score)
        order, results = itertools.count(), []
        waiting, passed = [(-reach[size], 0, size, 0.0, None)], [0] * (size + 1)
        while waiting and len(results) < count:
            _, _, at, behind, path = heapq.heappop(waiting)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                results.append((behind, ids))
                continue
            passed[at] += 1
            if passed[at] > count:
                continue
            for start, score, ids in arriving[at]:
                heapq.heappush(waiting, (-(reach[start] + behind + score), next(order), start,
                                         behind + score, (ids, path)))
        return results

    def learn(self, chunk: str) -> int:
        """Remember a chunk's best score, what its second-best loses, and the best ids, by Viterbi alone."""
        size, ahead, lookup = len(chunk), self.ahead.get, self.pieces.get
        first, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        came, by = [0] * (size + 1), [()] * (size + 1)
        for start in range(size):
            here, after, window = first[start], second[start], chunk[start:start + WINDOW]
            ways, longer = ahead(window) or self.look_ahead(window)
            if longer:
                ways, end = ways.copy(), start + WINDOW + 1
                while end <= size and (found := lookup(chunk[start:end], MISSING)) is not MISSING:
                    if found:
                        ways.append((end - start, found[0], found))
                    end += 1
            for length, score, found in ways:
                end, reached = start + length, here + score
                if reached > (best := first[end]):
                    other = after + score
                    second[end] = best if best > other else other
                    first[end], came[end], by[end] = reached, start, found
                elif reached > second[end]:
                    second[end] = reached
        at, ids = size, []
        while at:
            ids += by[at][:0:-1]
            at = came[at]
        ids.reverse()
        if b"".join([self.spelt[i] for i in ids]) != chunk.encode("utf-8", "replace"):
            self.unfaithful.add(chunk)
        self.remembered[chunk] = number = len(self.coded)
        self.scores.append(first[size])
        self.losses.append(first[size] - second[size])
        self.coded.append(array("i", ids).tobytes())
        return number

    def look_ahead(self, window: str) -> tuple[list[tuple[int, float, tuple]], bool]:
        """The pieces that ``window`` begins with, as length, score and piece, and whether it begins longer ones."""
        found = [self.pieces.get(window[:end]) for end in range(1, len(window) + 1)]
        found[0] = found[0] or self.spell(window[0])
        ways = [(length, x[0], x) for length, x in enumerate(found, 1) if x]
        self.ahead[window] = result = ways, len(window) == WINDOW and window in self.pieces
        return result

    def spell(self, character: str) -> tuple:
        """A character without a piece as bytes: the score, then the ids."""
        ids = [self.bytes.get(x, self.unknown) for x in character.encode("utf-8", "replace")]
        return self.byte_score * len(ids), *ids

    def decode(self, ids: list[int]) -> str:
        """The text that piece ids stand for."""
        raw = b"".join(map(self.spelt.__getitem__, ids)).decode("utf-8", "replace")
        return raw.replace(SPACE, " ").removeprefix(" ")

    def segment(self, text: str, count: int) -> tuple[bytes, float, list[dict]]:
        """The best ids of a text, their score, and up to ``count - 1`` further choices."""
        return self.segment_and_decode(text, count)[:3]

    def segment_and_decode(self, text: str, count: int) -> tuple[bytes, float, list[dict], bool]:
        """As ``segment``, and whether the best ids decode to the very text.

        They do if each chunk's ids do and no space was written as ``SPACE``.
        """
        chunks = self.chunk.findall(SPACE + text.replace(" ", SPACE))
        if len(self.remembered) > REMEMBERED_CHUNKS:
            self.forget()
        known, learn = self.remembered, self.learn
        numbers = [known[x] if x in known else learn(x) for x in chunks]
        coded = [self.coded[i] for i in numbers]
        places = np.array(numbers)
        total = math.fsum(np.frombuffer(self.scores)[places].tolist())
        losses = np.frombuffer(self.losses)[places]
        decodes = SPACE not in text and self.unfaithful.isdisjoint(chunks if self.unfaithful else ())
        deeper = min(count - 1, len(chunks))
        cheapest = np.sort(np.argpartition(losses, deeper - 1)[:deeper]) if deeper else []
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for at in cheapest:
            own = self.best(chunks[at], count)
            choices = heapq.nsmallest(count, (
                (loss + own[0][0] - score, changes + ((int(at), i, tuple(ids)),) * (i > 0))
                for loss, changes in choices for i, (score, ids) in enumerate(own)))
        starts = {int(at): sum(map(len, coded[:at])) // 4 for at in cheapest}
        others = [{"score": total - loss, "changes": [
            {"start": starts[at], "end": starts[at] + len(coded[at]) // 4, "ids": ids}
            for at, _, ids in changes]} for loss, changes in choices[1:]]
        return b"".join(coded), total, others, decodes


def applied(best: list[int], changes: list[dict]) -> list[int]:
    """The ids of a further choice: ``best`` with some stretches replaced."""
    ids = list(best)
    for change in sorted(changes, key=lambda x: -x["start"]):
        ids[change["start"]:change["end"]] = change["ids"]
    return ids


@functools.cache
def lattice(model_file: str) -> PieceLattice:
    return PieceLattice(model_file)


def _segmented(model_file: str, count: int):
    change = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model_file)
        for batch in text_slices(batches, "text"):
            coded, scores, decodes, others = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids, score, more, same = pieces.segment_and_decode(text or "", count)
                coded.append(ids)
                scores.append(score)
                decodes.append(same)
                others.append(more)
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(scores), pa.array(decodes),
                 pa.array(others, pa.list_(other))], ["doc_id", "ids", "score", "decodes", "others"])
    return run


def best_segmentations(docs: DataFrame, model_file: str, count: int = 4) -> DataFrame:
    """The ``count`` most probable segmentations of every text.

    Returns ``doc_id``, the best ``ids`` with their ``score`` (natural
    logarithm), whether the ids ``decode`` to the very text, and ``others``: the
    next best, each as its score and the ``changes`` to the best ids
    (``applied`` carries them out). A text with fewer segmentations has fewer
    others. A NULL text counts as empty; repeated rows each give a row.
    ``model_file`` is read on the executors.
    """
    return (docs.selectExpr("cast(doc_id AS long) AS doc_id", "text")
            .mapInArrow(_segmented(model_file, count), RESULT))
