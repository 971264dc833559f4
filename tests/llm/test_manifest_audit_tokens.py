"""Manifest, filter audit and byte-level tokens against plain versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import tiktoken

from ledgerwise.llm import queries
from ledgerwise.llm.byte_bpe import ByteBpe, decoded, encoded
from ledgerwise.llm.filter_audit import FIELD, filter_interactions, unpacked
from ledgerwise.llm.manifest import manifest, proofs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def docs(spark):
    """Languages of 1, 8, 9 and 70 documents, one null, with copies, odd characters and clashing columns."""
    rng = random.Random(3)
    texts = [
        None, "", " \n", "A" * 30, "word " * 250, "One two three " * 70, "cost $5 & more", "Ünï ÇÖDÉ 漢字 🙂 " * 60,
        " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(300)) + " #", "a\x1cb\x85c　d " * 220, "z" * 50_000,
    ]
    langs = ["en"] * 70 + ["de"] * 9 + ["fr"] * 8 + ["x"] + [None] * 3 + [""]
    rows = [(i * 7 % 101, rng.choice(texts), lang, rng.choice(["web", None, "böök"]), rng.choice([None, 5])) for i, lang in enumerate(langs)]
    rows += [rows[0], rows[0], (None, "w", "en", None, None)]
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS + ", place string, mask string")
    return frame.repartition(3)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) by recursion over lists."""

    def up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
        paths = [[] for _ in nodes]
        members = [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
            for run in runs:
                for own in run:
                    for i in members[own]:
                        paths[i].append(("".join(nodes[j] for j in run if j < own), "".join(nodes[j] for j in run if j > own)))
            members = [[i for j in run for i in members[j]] for run in runs]
            nodes = [sha(*(nodes[j] for j in run)) for run in runs]
        return nodes[0], paths

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = defaultdict(list)
    for r in rows:
        leaf = sha(*(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")))
        trees[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf, r["doc_id"]))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: up([leaf for *_, leaf, _ in sorted(trees[lang], key=lambda x: x[:3])]) for lang in langs}
    root, above = up([tops[lang][0] for lang in langs])
    return [
        (doc_id, leaf, tops[lang][0], root, path + upper)
        for lang, upper in zip(langs, above) for (*_, leaf, doc_id), path in zip(sorted(trees[lang], key=lambda x: x[:3]), tops[lang][1])
    ]


def test_manifest_and_proofs(docs):
    want = plain_proofs(docs.collect())
    made = manifest(docs)
    found = proofs(made).collect()
    assert made.root == want[0][3]
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], *map(tuple, r["path"])) for r in found) == Counter((*w[:4], *w[4]) for w in want)
    few = proofs(made, docs.where("doc_id in (7, 14, 0)")).collect()
    assert Counter((r["doc_id"], *map(tuple, r["path"])) for r in few) == Counter((w[0], *w[4]) for w in want if w[0] in (7, 14, 0))


def test_changed_documents_fail_their_proof(docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in docs.collect()}
    found = queries.document_manifest(docs.sparkSession, str(tmp_path)).collect()
    assert len(found) == docs.count()
    for r in found:
        changed = r["doc_id"] is not None and _crc(r["doc_id"]) % 3 == 0 and re.search("[A-Z]", rows[r["doc_id"]]["text"] or "")
        assert r["verified"] == (not changed) == (r["folded_root"] == r["root"])
    assert {r["verified"] for r in found} == {True, False}


def _crc(doc_id: int) -> int:
    import zlib

    return zlib.crc32(str(doc_id).encode())


def test_one_document_and_none(spark, docs):
    one = proofs(manifest(docs.limit(1))).collect()
    assert [(r["leaf"], r["path"]) for r in one] == [(one[0]["root"], [])]
    none = manifest(docs.limit(0))
    assert none.root is None and proofs(none).collect() == []


def test_filter_interactions(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 100, 2)] + [(4, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    good, toxic = ({r["doc_id"] for r in labels.collect() if r[c] == 1} for c in ("quality", "toxic"))
    rows = docs.collect()
    ids = defaultdict(list)
    for r in rows:
        ids[r["text"] or ""].append(-1 if r["doc_id"] is None else r["doc_id"])

    def fails(r) -> str:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return "".join(f for f, failed in zip("ABCDE", [
            len(words) < 200, 100 * len({*words}) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), min(ids[text]) < (-1 if r["doc_id"] is None else r["doc_id"]),
        ]) if failed)

    want = Counter()
    for r in rows:
        failed, part = fails(r), r["lang"] or ""
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, own in enumerate(order, 1):
                now = own in failed and not gone
                for name, true in [
                    ("kept", not gone and own not in failed), ("removed", now), ("redundant", gone and own in failed), ("unique_fails", failed == own),
                    ("good_lost", now and r["doc_id"] in good), ("toxic_lost", now and r["doc_id"] in toxic),
                ]:
                    want[part, order, step, name] += bool(true)
                want[part, own, "shapley"] += now
                gone |= own in failed
    found = filter_interactions(docs, labels).collect()
    assert len({(r["part"], r["filter_order"], r["step"]) for r in found}) == len(found) == 600 * len({r["lang"] or "" for r in rows})
    for r in found:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == want[r["part"], r["filter_order"], r["step"], name], (r, name)
        assert r["shapley"] == want[r["part"], r["filter_order"][r["step"] - 1], "shapley"]
    assert filter_interactions(docs.limit(0), labels).count() == 0


def test_packed_fields_do_not_carry():
    full = (1 << FIELD) - 1
    assert unpacked(full | 7 << 2 * FIELD, 3) == [full, 0, 7]


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def plain_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_merges_equal_a_plain_encoder(ranks_path):
    rng, plain, vocabulary = random.Random(2), plain_encoding(ranks_path), ByteBpe(ranks_path)
    letters = ["the", "in", "er", "t", "h", "e", "n", "i", "g", " ", "  ", "\n", "'s", "ca", "é", "漢", "🙂", "7", "!?", "\x1c", "　"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    texts += ["a" * 30_001, "ab" * 20_000, " " * 999 + "x", "".join(rng.choice("thein") for _ in range(100_000))]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in vocabulary.encode(texts)] == plain.encode_ordinary_batch(texts)


def test_token_round_trip_of_documents(docs, ranks_path):
    plain = plain_encoding(ranks_path)
    found = decoded(encoded(docs, ranks_path), ranks_path).collect()
    want = Counter((r["doc_id"], (r["text"] or "").encode(), *plain.encode_ordinary(r["text"] or "")) for r in docs.collect())
    assert Counter((r["doc_id"], bytes(r["content"]), *r["ids"]) for r in found) == want
