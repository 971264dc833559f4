"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

A text is split by a pattern, and each match is merged on its own: always the neighbours whose
union has the lowest rank, the leftmost ones first.  A queue with a bucket of places per rank finds them.  Bits
tell which buckets hold something, and bits above those tell where to look, so what a merge costs
doesn't depend on how long a match is.  All new words of many texts share a queue, and the places
in a bucket are merged together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public byte-level vocabularies split texts.  White space is Unicode's: the module's own also takes U+001C to U+001F.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Every chunk between spaces is split on its own: a match never reaches over a space that a character follows.
_CHUNKS = re.compile(r" (?=\S)")
#: Chunks whose ids a Python worker remembers at most.
REMEMBERED = 500_000
#: Bytes of text, or ids, that are worked on together.
AT_ONCE = 1 << 22
#: Bits per word of the queue's bitmap.
WORD = 256
NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Places to merge, in a bucket per rank."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (ranks // WORD + 1)
        self.filled = 0  # a bit for each word that isn't zero

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """File each place under its rank, if it has one."""
        some = np.flatnonzero(ranks != NO_RANK)
        some = some[np.argsort(ranks[some], kind="stable")]
        ranks, places = ranks[some], places[some]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()] if len(ranks) else []
        for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if (bucket := self.buckets.get(rank)) is not None:
                bucket.append(places[start:stop])
            else:
                self.buckets[rank] = [places[start:stop]]
                self.words[rank // WORD] |= 1 << rank % WORD
                self.filled |= 1 << rank // WORD

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places from left to right, some maybe twice."""
        at = (self.filled & -self.filled).bit_length() - 1
        word = self.words[at]
        rank = at * WORD + (word & -word).bit_length() - 1
        self.words[at] = word & (word - 1)
        if not self.words[at]:
            self.filled &= self.filled - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))


class ByteBpe:
    """A vocabulary: texts to ids and ids to bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.size = max(self.tokens) + 2
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (left * self.size + right, rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None
        )
        self.pairs, self.unions = (np.array(x, kind) for x, kind in zip(zip(*pairs), (np.int64, np.int32)))
        #: Tokens that may be part of a token with a lower rank than their own.
        self.early = np.zeros(self.size, bool)
        for part in np.divmod(self.pairs, self.size):
            self.early[part[part > self.unions]] = True
        self.known: dict[str, bytes] = {}

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two neighbours' union, or NO_RANK."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, wanted)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == wanted, self.unions[at], NO_RANK)

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece (none is empty), 32-bit numbers in the machine's byte order."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text = np.frombuffer(b"".join(pieces), np.uint8)
        size, none = len(text), self.size - 1  # no token has the id ``none``
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(pieces)), lengths)
        # A part of a piece starts at its index; ``size`` stands for no part.
        ids = np.append(self.bytes[text], np.int32(none))
        following, previous = np.arange(1, size + 2), np.arange(-1, size)
        following[ends - 1], previous[ends - lengths], previous[size], following[size] = size, size, size, size
        pair = np.append(self.union(ids[:-1], ids[following[:-1]]), np.int32(NO_RANK))
        queue = RankQueue(self.size)
        queue.push(pair, np.arange(size + 1))
        while queue.filled:
            rank, places = queue.pop()
            waiting = places = places[pair[places] == rank]  # other merges took the rest
            if len(places) > 1:
                waiting = places = places[np.append(True, places[1:] != places[:-1])]
                # Of places that share a part, every second one from the left merges.
                shares = np.append(False, following[places[:-1]] == places[1:])
                if shares.any():
                    index = np.arange(len(places))
                    places = places[(index - np.maximum.accumulate(np.where(shares, 0, index))) % 2 == 0]
            gone = following[places]
            end = following[gone]
            if len(places) > 1 and self.early[rank]:
                token = np.full(len(places), rank)
                sooner = (self.union(ids[previous[places]], token) < rank) | (self.union(token, ids[end]) < rank)
                sooner |= np.append(end[:-1] == places[1:], False) & (self.union(token[:1], token[:1]) < rank)
                if sooner.any():
                    # What such a merge makes possible comes before its piece's later places of this rank.
                    earlier, own = np.cumsum(sooner) - sooner, owner[places]
                    now = earlier == np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1]), earlier, 0))
                    queue.push(np.full(len(waiting), rank), waiting)
                    places, gone, end = places[now], gone[now], end[now]
            ids[places], pair[gone], following[places], previous[end] = rank, NO_RANK, end, places
            ids[gone] = none
            after = self.union(ids[places], ids[following[places]])
            before = previous[places]
            ahead = self.union(ids[before], ids[places])
            pair[places], pair[before], pair[size], following[size], previous[size] = after, ahead, NO_RANK, size, size
            queue.push(np.concatenate([after, ahead]), np.concatenate([places, before]))
        left = np.flatnonzero(ids != none)
        found = ids[left].tobytes()
        cuts = (4 * np.searchsorted(left, ends)).tolist()
        return [
            found[a:b] if (whole := self.ranks.get(piece)) is None else np.int32(whole).tobytes()
            for piece, a, b in zip(pieces, [0, *cuts], cuts)
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers in the machine's byte order."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # The first chunk has no space before it; a line feed marks it, which no other chunk starts with.
        chunks = [_CHUNKS.split("\n" + text) for text in texts]
        new = set().union(*chunks) - self.known.keys()
        # A piece of text per chunk is the rule; only chunks with more are kept as lists.
        single, several = {}, {}
        for chunk in new:
            found = _SPLIT.findall(chunk[1:] if chunk[0] == "\n" else " " + chunk)
            if len(found) == 1:
                single[chunk] = found[0]
            else:
                several[chunk] = found
        pieces = [*{*single.values()}.union(*several.values())]
        ids = dict(zip(pieces, self.merged([piece.encode() for piece in pieces]))) if pieces else {}
        self.known.update((chunk, ids[piece]) for chunk, piece in single.items())
        self.known.update((chunk, b"".join([ids[piece] for piece in found])) for chunk, found in several.items())
        return [b"".join(map(self.known.__getitem__, own)) for own in chunks]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


#: A Python worker serves many tasks; it loads each vocabulary once.
_loaded: dict[str, ByteBpe] = {}


def _vocabulary(path: str) -> ByteBpe:
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that hold about as much text or as many ids as are worked on together; one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)) if column == "text" else pc.list_value_length(batch.column(column)), 0))
    cuts = np.flatnonzero(np.diff(np.floor_divide(sizes, AT_ONCE), prepend=0)).tolist()
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
        if start < stop:
            yield batch.slice(start, stop - start)


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the token ids of its whole text, without special tokens.

    ``ranks_path`` names a file of base64 tokens with their ranks that every executor can read.  Null and
    empty texts have no ids; repeated rows each get theirs; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for part in (part for batch in batches for part in _parts(batch, "text")):
            ids = vocabulary.encode([text or "" for text in part.column("text").to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, content) for every row of ``tokens`` (doc_id, ids): the bytes that the ids stand for.

    They are a text's UTF-8 bytes when the ids are all of a text's.  Null and empty ids give no bytes, and an id
    that the vocabulary lacks is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for part in (part for batch in batches for part in _parts(batch, "ids")):
            content = [vocabulary.decode(ids.as_py() or []) for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "ids"]).columns, pa.array(content, pa.binary())], ["doc_id", "ids", "content"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, content binary")
