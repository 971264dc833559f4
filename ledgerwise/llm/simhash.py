"""SimHash near-duplicates: fingerprints of word shingles, compared as bit planes.

Two fingerprints at most ``distance`` bits apart differ in at most ``distance`` bytes.
So each distinct fingerprint is filed once for every choice of ``distance`` bytes, under
the remaining bytes, and every close pair meets in at least one file.  A file holds at
most 256 ** distance distinct fingerprints however many copies the corpus has.

Inside a file the fingerprints are stored as bit planes: plane ``j`` holds bit ``j`` of all
of them, 64 to a machine word.  One fingerprint is compared with all others at once by
adding the planes' differences in carry-save counters, and blocks of 64 fingerprints are
dropped as soon as all of them exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.components import component_labels
from ledgerwise.llm.storage import saved

SEED = 42
#: Shingles whose bits are counted at a time; bounds the memory that a long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A-Z is lower-cased and words end at ASCII white space.  A text with fewer words than a
    shingle is one shingle; null and texts without words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words + 1, 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        stop = min(start + SHINGLES_AT_ONCE, last)
        hashes = np.fromiter(
            (digest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, stop)), "<u8", stop - start
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    ids = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(of_batches, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Pairs (i, j), i < j, that connect all of ``values`` at most ``distance`` bits apart.

    Each value is linked to the first later ones it is close to and which nothing has
    reached yet, so there are fewer links than values, yet every close pair is connected.
    """
    n = len(values)
    blocks = -(-n // 64)
    bits = np.zeros((64, blocks * 64), np.uint8)
    bits[:, :n] = (values[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    varied = [j for j in range(64) if 0 < int(bits[j, :n].sum()) < n]  # the others never differ
    counters, everything = (distance + 1).bit_length(), np.uint64(0xFFFFFFFFFFFFFFFF)
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(n - 1):
        live = np.arange(i // 64, blocks)
        count = np.zeros((counters, len(live)), np.uint64)
        over = np.zeros(len(live), np.uint64)
        for j in varied:
            carry = planes[j, live] ^ (everything if bits[j, i] else np.uint64(0))
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry | _exceeds(count, distance)
            if (over == everything).any():
                keep = over != everything
                live, count, over = live[keep], count[:, keep], over[keep]
                if not len(live):
                    break
        if len(live):
            close = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
            block, bit = np.nonzero(close)
            for other in (live[block] * 64 + bit).tolist():
                if i < other < n and (a := find(i)) != (b := find(other)):
                    root[b] = a
                    links.append((i, other))
    return links


def _exceeds(count: np.ndarray, limit: int) -> np.ndarray:
    """Bit mask of the lanes whose counter (planes from the lowest bit up) is over ``limit``."""
    over, equal = np.zeros_like(count[0]), np.full_like(count[0], 0xFFFFFFFFFFFFFFFF)
    for k in range(len(count) - 1, -1, -1):
        if limit >> k & 1:
            equal = equal & count[k]
        else:
            over, equal = over | (equal & count[k]), equal & ~count[k]
    return over


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all values of column ``fingerprint`` within ``distance`` bits."""
    masks = [sum(0xFF << 8 * byte for byte in chosen) for chosen in combinations(range(8), distance)]
    keeps = [(~mask & 0xFFFFFFFFFFFFFFFF) for mask in masks]
    files = F.array(
        *(
            F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(k - (1 << 64) if k >> 63 else k)).alias("rest"))
            for i, k in enumerate(keeps)
        )
    )
    groups = (
        distinct.select("fingerprint", F.explode(files).alias("file"))
        .groupBy("file").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                values = np.sort(members.values.to_numpy(zero_copy_only=False))
                for i, j in close_links(values.view(np.uint64), distance):
                    a.append(values[i])
                    b.append(values[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest doc_id that
    links of at most ``distance`` (0 to 3) differing bits reach, the row's own included.

    Texts without words, null ones too, share the fingerprint zero and link like any other.
    Repeated rows each get their row.  A null doc_id stays null, links like any other row,
    and never names a group unless all its members are null.  Other columns are ignored.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = component_labels(fingerprint_links(distinct, distance))
    labelled = saved(
        distinct.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    )
    smallest = saved(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")))
    named = saved(labelled.join(smallest, "label").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
