"""Token ids of whole texts, made on the executors with a tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a Python worker remembers at most; beyond it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Documents that cross to Python at a time are few enough for very long texts.
PIECES_AT_ONCE = 512
#: Controls at which Python splits words and the tokenizer doesn't.
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Words that a plain scan splits as the tokenizer does: no special tokens, no letters that compose.
_PLAIN = re.compile(r"[!-;=-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+")


class WordIds(dict):
    """Ids of white-space separated words as little-endian unsigned 32-bit bytes, kept once made.

    The tokenizer never joins letters across white space, so a text's ids are those of its
    words in order.  Plain words skip the tokenizer's normalisation, which takes most time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level alphabet: printable bytes stand for themselves, the rest for letters from 256 up.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if _PLAIN.fullmatch(word):
            model, letters = self.tokenizer.model, self.letters
            ids = [
                token.id
                for part in _PARTS.findall(word.lower())
                for token in model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(letters))
            ]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def of_text(self, text: str) -> bytes:
        if any(c in text for c in _CONTROLS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


#: A Python worker serves many tasks; it loads each tokenizer once.
_ids_of: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row of ``docs``: its token ids and ``end_id``.

    Only documents of over ``capacity`` ids are cut, into pieces of ``capacity``; the last may be
    shorter.  ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty text has
    the end id alone; repeated rows each get their pieces; other columns are ignored.
    ``tokenizer_path`` must exist on every executor; by default it is the file
    ``word_bpe_49k.json`` in their folder ``TOKENIZER_DIR``.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        if path not in _ids_of:
            _ids_of[path] = WordIds(path)
        words = _ids_of[path]
        for batch in batches:
            for at in range(0, batch.num_rows, PIECES_AT_ONCE):
                part = batch.slice(at, PIECES_AT_ONCE)
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(part.column("text")):
                    found = words.of_text(text.as_py() or "") + end
                    for piece, start in enumerate(range(0, len(found), width)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(found[start : start + width])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    ids = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
