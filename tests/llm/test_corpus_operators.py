"""Corpus operators against brute force on small rows that the tests build.

All texts, labels, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwise.llm import queries
from ledgerwise.llm.components import component_labels
from ledgerwise.llm.embedding_dedup import embedding_groups
from ledgerwise.llm.html_text import main_text, page_texts
from ledgerwise.llm.licences import PHRASES, licence_notices
from ledgerwise.llm.line_dedup import PASSES, aligned_blocks, in_equal_order, shared_lines_removed
from ledgerwise.llm.line_rules import ruled
from ledgerwise.llm.mixing import mixed
from ledgerwise.llm.packing import best_filling, pack, packing_plan
from ledgerwise.llm.quality import fit_quality_model, quality_scores
from ledgerwise.llm.simhash import close_links, simhash_groups
from ledgerwise.llm.tokens import token_pieces
from ledgerwise.llm.toxicity import fit_toxicity_model, toxicity_scores

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone walks quietly under bright morning light while seven birds cross open fields toward distant hills".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Nulls, blanks, odd white space, a long text, copies, near-copies and licence lines."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (1, 2, 3, 60, 80, 200)]
    return [
        None, "", " \t\n", "A\x0bb c  D", "All rights reserved. CC BY all rights reserved", "x " * 300, prose(rng, 30_000),
        *base, *base, base[5].replace("river", "River"), base[4] + " end", "\n".join([base[3], "own line", base[3]]), "# * $ <b>|&%", "Ünï çödé 漢字 🙂 " * 20,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, texts[8], None, None, None)], DOCS).withColumn("length", F.lit("clash")).withColumn("score", F.lit("clash"))


def groups_of(links: list[tuple], members: list) -> dict:
    root = {m: m for m in members}
    for _ in members:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (1, 0), (500, 501)]
    found = {r["vertex"]: r["label"] for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = groups_of([e for e in edges if e[0] != e[1]], sorted(found))
    assert len({*zip(found.values(), (want[v] for v in found))}) == len({*want.values()}) == 3


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_bit_planes_find_what_counting_bits_finds(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**63, 4, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 50, 2)).astype(np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()]))
    n = len(values)
    want = groups_of([(i, j) for i in range(n) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= distance], range(n))
    assert groups_of(close_links(values, distance), range(n)) == want


def test_simhash_groups(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))

    rows = docs.collect()
    prints = [plain(r["text"]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    root = groups_of(links, range(len(rows)))
    smallest = {g: min((r["doc_id"] for i, r in enumerate(rows) if root[i] == g and r["doc_id"] is not None), default=None) for g in root.values()}
    want = Counter((r["doc_id"], f"{p:016x}", smallest[root[i]]) for i, (r, p) in enumerate(zip(rows, prints)))
    assert Counter(map(tuple, simhash_groups(docs).collect())) == want


def test_best_filling_equals_trying_all():
    rng = random.Random(13)
    for _ in range(300):
        counts = Counter(rng.randrange(3, 40) for _ in range(rng.randrange(9)))
        room = rng.randrange(60)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        found = best_filling(room, sorted(counts), counts)
        assert sum(found) == max(sums) and not Counter(found) - counts


def test_packing_reaches_the_lower_bound_and_keeps_counts():
    rng = random.Random(1)
    counts = Counter(min(100, int(rng.lognormvariate(3, 1)) + 1) for _ in range(3000))
    runs = packing_plan(dict(counts), 100)
    placed = Counter()
    for length, _, count, _, _ in runs:
        placed[length] += count
    assert placed == counts
    assert max(s + n for _, _, n, s, _ in runs) == math.ceil(sum(k * n for k, n in counts.items()) / 100)


def test_many_tiny_pieces_fill_sequences(spark):
    pieces = spark.range(10_000).select("id", F.lit(1).alias("length")).union(spark.range(30).select("id", F.lit(4000)))
    end = Counter()
    for r in sorted(pack(pieces, capacity=4096).collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert end[r["sequence_id"]] == r["offset"]
        end[r["sequence_id"]] += r["length"]
    # 30 sequences take 96 tiny pieces each, and the other 7,120 fill two more.
    assert sorted(end.values()) == [3024] + [4096] * 31


def test_pieces_rebuild_the_token_ids_and_fill_sequences(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter(
        (r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1])) for r in docs.collect()
    )
    rows = pack(token_pieces(docs, capacity=256), capacity=256).collect()
    single = {k: v for k, v in want.items() if v == 1 and sum(n for (i, _), n in want.items() if i == k[0]) == 1}
    for doc_id, ids in single:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == list(ids)
        assert [r["length"] for r in own[:-1]] == [256] * (len(own) - 1) and [r["start"] for r in own] == [256 * i for i in range(len(own))]
    assert sum(r["length"] for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    end = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert end[r["sequence_id"]] == r["offset"]
        end[r["sequence_id"]] += r["length"]
    assert max(end.values()) <= 256


def passages_left(spark, *texts: str, min_words: int = 50) -> list[tuple[str, int]]:
    """Text and removed lines of each of ``texts``, the first of which is the earliest document."""
    found = shared_lines_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words)
    return [(r["text"], r["n_removed_lines"]) for r in sorted(found.collect())]


def test_moved_and_repeated_lines_are_found(spark):
    assert passages_left(spark, "a\nb\nc\nd\ne\nf\ng\nh", "f\ng\nh\na", min_words=1)[1] == ("", 4)
    assert passages_left(spark, "a\nb", "a\na\nb", min_words=1)[1] == ("", 3)


def test_alignment_takes_the_longest_row_in_equal_order_first():
    rng = random.Random(12)
    for _ in range(300):
        places = [rng.randrange(8) for _ in range(rng.randrange(9))]
        row = in_equal_order(places)
        longest = max(bin(m).count("1") for m in range(1 << len(places)) if (own := [p for i, p in enumerate(places) if m >> i & 1]) == sorted(own))
        assert row == sorted(set(row)) and [places[i] for i in row] == sorted(places[i] for i in row) and len(row) == longest
    keepers = [{"no_id": False, "id": i, "content": 0} for i in range(2)]
    shared = [{"keeper": keepers[i % 2], "there": 99 - i // 2, "first": i, "last": i, "following": i + 1} for i in range(60)]  # all moved
    rows = aligned_blocks(shared)
    assert sorted(b["first"] for row in rows for b in row) == [*range(60)] and all(len({b["keeper"]["id"] for b in row}) == 1 for row in rows)
    assert len(rows) == 60 > 2 * PASSES


def test_passages_reach_over_blank_lines(spark):
    rng = random.Random(8)
    parts, own = [prose(rng, 30) for _ in range(3)], [prose(rng, 60) for _ in range(3)]
    spaced, long = "\n\n".join(parts), "\n \n\n".join(prose(rng, 60) for _ in range(2))
    found = passages_left(spark, f"{own[0]}\n\n{spaced}\n{long}", f"{own[1]}\n\n{spaced}\n\nend", "\n".join([*parts, own[2]]), f"{long}\nend")
    assert found[1:] == [(f"{own[1]}\n\n\nend", 5), (own[2], 3), ("end", 4)]


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(2)
    passage, short, own = "\n".join(prose(rng, 30) for _ in range(2)), prose(rng, 8), [prose(rng, 40) for _ in range(4)]
    rows = [(0, f"{own[0]}\n{passage}"), (1, f"{own[1]}\n{passage}\n{short}"), (2, f"{short}\n{own[2]}"), (3, None), (4, ""), (5, f"{own[0]}\n{passage}"), (1, f"{own[1]}\n{passage}\n{short}")]
    found = shared_lines_removed(spark.createDataFrame(rows, "doc_id long, text string"), min_words=50).collect()
    want = Counter([(0, rows[0][1], 0), (1, f"{own[1]}\n{short}", 2), (1, f"{own[1]}\n{short}", 2), (2, rows[2][1], 0), (3, None, 0), (4, "", 0), (5, "", 3)])
    assert Counter(map(tuple, found)) == want


def test_only_blocks_of_one_earlier_document_go(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 20) for _ in range(4))
    assert passages_left(spark, f"{a}\n{b}", f"{c}\n{d}", f"{a}\n{b}\n{c}\n{d}", f"{d}\n{b}\n{a}")[2:] == [(f"{a}\n{b}\n{c}\n{d}", 0), (f"{d}\n{b}\n{a}", 0)]


def test_removed_lines_equal_a_search_of_all_blocks(spark):
    rng = random.Random(10)
    texts = ["\n".join(rng.choice(["", "a", "b b", "c c c", "d", "e e"]) for _ in range(rng.randrange(1, 30))) for _ in range(40)]
    worded = [[(i, line) for i, line in enumerate(t.split("\n")) if line] for t in texts]
    want = []
    for n, lines in enumerate(worded):
        earlier = {tuple(x for _, x in w[i:j]) for w in worded[:n] for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                block = tuple(x for _, x in lines[i:j])
                if sum(len(x.split()) for x in block) >= 7 and block in earlier:
                    gone |= set(range(i, j))
        places = {lines[k][0] for k in gone} | {p for k in gone if k + 1 in gone for p in range(lines[k][0], lines[k + 1][0])}
        want.append(("\n".join(x for i, x in enumerate(texts[n].split("\n")) if i not in places), len(places)))
    assert passages_left(spark, *texts, min_words=7) == want


def test_embedding_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(size=16) * 0.1 * (i % 4)).tolist() for i in range(120)]
    rows = [(i, v, None if i == 7 else i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [1.0], 0)]
    found = {r[0]: tuple(r)[1:] for r in embedding_groups(spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>, label int"), tile_rows=16).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(i, j) for i in range(120) for j in range(120) if i != j and 7 not in (i, j) and i % 2 == j % 2 and x[i] @ x[j] >= 0.93]
    root, degree = groups_of(links, range(120)), Counter(i for i, _ in links)
    assert found == {i: (degree[i], root[i], root[i] == i) for i in range(120)} | {i: (0, i, True) for i, _, _ in odd}


def test_licence_phrases_equal_a_plain_search(docs):
    found = {r["doc_id"]: r for r in licence_notices(docs).collect()}
    for r in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(found[r["doc_id"]])[1:6] == want


def test_changed_licence_notice_keeps_its_label(spark):
    text = "Permission is hereby, granted free of charge to any other person obtaining a copy of this software"
    rows = licence_notices(spark.createDataFrame([(1, text), (2, "permission to copy this software")], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {1: "mit", 2: ""}


def test_related_licences_are_told_apart(spark):
    tries = {
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License": "cc-by-nc",
        "licensed under a Creative Commons Attribution (BY) 4.0 International License": "cc-by",
        "Licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "Licensed under the GNU General Public License (GPL) version 3": "gpl,gpl-3.0",
        "Licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
        "Licensed under the Apache License, Version 2.0. Docs are licensed under CC BY-SA 4.0": "apache-2.0,cc-by,cc-by-sa",
    }
    rows = licence_notices(spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(rows)] == list(tries.values())


def test_text_measures_equal_a_plain_count(docs):
    found = {r["doc_id"]: tuple(r)[1:6] for r in ruled(docs).collect()}
    assert Counter((r["doc_id"], r["text"]) for r in ruled(docs).collect()) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    for r in docs.where("doc_id is not null").collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated))
        assert found[r["doc_id"]] == want


def test_documents_of_template_lines_are_not_kept(spark):
    rng = random.Random(4)
    template = [prose(rng, 30) for _ in range(3)]
    rows = [(i, "\n".join([*template, f"number {prose(rng, 5)}"]), "host") for i in range(30)] + [(99, prose(rng, 90), "host")]
    kept = {r["doc_id"]: r["kept"] for r in ruled(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: False for i in range(30)} | {99: True}
    left = {r["doc_id"]: r["text"] for r in ruled(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert left == {i: text.split("\n")[-1] for i, text, _ in rows}


def test_shortages_go_to_siblings_and_budgets_hold(spark):
    rows = [(i, "w" * 400, lang, source, 0) for i, (lang, source) in enumerate([("en", "a")] * 400 + [("en", "b")] * 20 + [("de", "c")] * 100)]
    taken = mixed(spark.createDataFrame(rows, DOCS), domain=F.lit("web"), budget=40_000, epochs=2, weights={"lang": {"en": 3, "de": 1}, "source": {"a": 1, "b": 1}})
    sums = {(r["lang"], r["source"]): r["t"] for r in taken.groupBy("lang", "source").agg(F.sum("tokens").alias("t")).collect()}
    # b can give 2 epochs of 2,000 tokens; the rest of its half of 30,000 goes to a, not to de.
    assert sums == {("en", "b"): 4000, ("en", "a"): 26_000, ("de", "c"): 10_000}


def test_leaves_of_long_documents_come_close_to_their_budget(spark):
    rows = spark.createDataFrame([(i, f"{i:04}" * 1000, "en", "a", 0) for i in range(10)], DOCS)
    sums = [mixed(rows, domain=F.lit("web"), budget=n).agg(F.sum("tokens")).first()[0] for n in (4600, 4400, 10_600)]
    assert sums == [5000, 4000, 11_000]


PROSE = "The river ran past the mill and it's quiet there today while seven birds crossed the open field."


@pytest.mark.parametrize("page", [
    f"<body><article><a title=don't></a><p>{PROSE}</p><p>{PROSE}</p></article></body>",
    f'<body><article><p class="a"">{PROSE}</p><p>{PROSE}</p></article></body>',
    f'<body><article><p title="x>{PROSE}</p><p>{PROSE}<a href="u"></a></p></article></body>',
    f'<body><article><p title="a > b">{PROSE}</p><p data-x=\'{{"a": "<b>"}}\'>{PROSE}</p></article></body>',
    f'<body><main><section class="menu-of-the-day"><p>{PROSE}</p><p>{PROSE}</p></section></main></body>',
    f'<body><div class="menu-of-the-day"><p>{PROSE}</p><p>{PROSE}</p></div></body>',
    f'<body><article><p>{PROSE}</p><p>{PROSE}</p></article><div class="reader-replies"><p>{PROSE * 5}</p></div></body>',
    f'<body><article><p>{PROSE}</p><p>{PROSE}</p><div class="comments"><p>{PROSE * 5}</p></div></article><a href="cut off',
])
def test_odd_markup_and_names_cost_no_article(page):
    assert main_text(page, {}) == f"{PROSE}\n{PROSE}"


@pytest.mark.parametrize("part", ['<a b="', "<", "<a b='x' ", "<!--", "<div>", "<script>", '<p a="x="y" '])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.monotonic()
    main_text(part * 30_000, {})
    assert time.monotonic() - start < 20


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies, accept all</div>
    <ul class="menu"><li>one<li>two</ul><div id="content"><h2>Title &eacute;</h2><p>First   paragraph with <a href="x">a link</a> and more words.<p>Second &amp; last
    one.<script>var x = "</p>";</script><form><label>Mail</label></form><div class="comments"><p>Readers write at length here</p></div></div><footer>Copyright</footer></body></html>"""
    assert main_text(page, {}) == "Title é\nFirst paragraph with a link and more words.\nSecond & last one."


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=text>{}</div>", "{}"])
def test_boxes_and_tables_do_not_cut_an_article(around):
    lead, body, advert = "lead " * 30, "body " * 60, "buy " * 90
    cells = "".join(f"<tr><td>{i}</td><td>{i * i}</td></tr>" for i in range(40))
    box = f"<div class=ad><div><p>{advert}</p></div></div>"
    page = f"<body><nav>one two three</nav>{around.format(f'<h1>Title</h1><p>{lead}</p>{box}<p>{body}</p><table>{cells}</table>')}<footer>Copyright</footer></body>"
    assert main_text(page, {}).split() == ["Title", *lead.split(), *body.split(), *(str(x) for i in range(40) for x in (i, i * i))]


def test_no_page_loses_all_its_text(spark):
    text = "plain words of the article " * 5
    marked = f"<body>{'outside ' * 30}<div>{'more outside ' * 30}</div><article><p>{text}</p></article></body>"
    tries = [
        f'<body class="no-sidebar"><p>{text}</p></body>', f'<body><article class="post comments-open"><p>{text}</p></article></body>',
        f"<body><p>{text}</p></body>", f"<body><div><p>{text}</p></div></body>", f"<html><head><meta charset=utf-8><title>T</title><body><p>{text}</p></body></html>",
    ]
    pages = spark.createDataFrame([(i, "u", page) for i, page in enumerate([*tries, *[marked] * 20])], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_texts(pages).collect()} == dict.fromkeys(range(25), text.strip())


def test_pages_without_words_give_empty_texts(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p></p>"), (4, "u", "plain words")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_texts(pages).collect()} == {1: "", 2: "", 3: "", 4: "plain words"}


def test_toxicity_tolerates_inserted_characters(spark):
    rng = random.Random(6)
    clean = [". ".join([*(prose(rng, 9) for _ in range(8)), "what a sight you are such a day today"]) for _ in range(120)]
    toxic = [f"{t}. you are such a {rng.choice(['blockhead', 'nincompoop'])} today" for t in clean[:50]]
    model = fit_toxicity_model([*clean[50:], *toxic], [False] * 70 + [True] * 50)
    tries = [None, "", clean[0], "what a blockhead you are", "what a b-l-o-c-k-h-e-a-d", "what a blockxhead", "what a b l o c k h e a d", clean[1]]
    rows = toxicity_scores(spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string"), model).collect()
    assert [r["score"] >= 0.7 for r in sorted(rows)] == [False, False, False, True, True, True, True, False]
    assert fit_toxicity_model(["a b c"], [True]) is None


def test_quality_is_learnt_without_bad_labels(spark):
    rng = random.Random(7)
    good = [". ".join(prose(rng, 12).capitalize() for _ in range(6)) for _ in range(400)]
    bad = [" | ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for _ in range(100)]
    sample = [(t, True) for t in good[:200]] + [(t, None) for t in good[200:350] + bad[:60]]
    model = fit_quality_model(spark.createDataFrame(sample, "text string, trusted boolean"))
    tries = good[350:] + bad[60:] + [None, ""]
    rows = quality_scores(spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string"), model).collect()
    right = sum((r["score"] >= 0.3) == (r["doc_id"] < 50) for r in rows if r["doc_id"] < 90)
    assert right >= 87 and len(rows) == 92


def test_every_operator_takes_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash_groups(docs).count() == shared_lines_removed(docs).count() == pack(token_pieces(docs)).count() == 0
    assert licence_notices(docs).count() == ruled(docs).count() == mixed(docs).count() == 0
    assert quality_scores(docs, None).count() == toxicity_scores(docs, None).count() == 0
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_classifiers_on_held_out_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    for scores, label in ((queries.document_quality, "quality"), (queries.document_toxicity, "toxic")):
        held = scores(spark, source).where("held_out").join(labels, "doc_id")
        found = Counter({(r[0], r[1]): r[2] for r in held.groupBy(label, "predicted").count().collect()})
        assert found[1, 1] >= 0.8 * (found[1, 1] + found[1, 0]), ("recall", label, found)
        assert found[1, 1] >= 0.8 * (found[1, 1] + found[0, 1]), ("precision", label, found)


def test_toxicity_is_learnt_from_long_texts_too(spark, tmp_path):
    """Made-up texts of over 20,000 characters, the toxic ones with an insult in a third of their sentences."""
    rng = random.Random(11)

    def text(toxic: bool, sentences: int) -> str:
        return " ".join(prose(rng, 10) + (" you blockhead." if toxic and i % 3 == 0 else ".") for i in range(sentences))

    rows = [(i, text(i % 2 == 0, 400 if i < 60 else 3), "en", "s", 0) for i in range(100)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 0, int(i % 2 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = queries.document_toxicity(spark, str(tmp_path)).collect()
    assert all(r["predicted"] == (r["doc_id"] % 2 == 0) for r in found) and len(found) == 100


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.table(spark, source, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, source)
        assert result.columns == docs.columns
        docs = result
    assert corpus_pipeline.run(spark, source).select(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096


def test_pipeline_stages_take_odd_rows_and_no_rows(spark):
    """Null and empty texts, repeated rows, and columns with the names that stages use for their own."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.table(spark, source, "documents")
    odd = docs.limit(60).union(docs.limit(5)).union(spark.createDataFrame([(-1, None, "en", "s", None), (-2, "", None, None, 0)], docs.schema))
    clashing = {name: F.concat(F.lit(f"{name} of "), F.col("doc_id")) for name in ("score", "tokens", "domain", "epoch", "n_removed_lines", "carried", "length")}
    odd = odd.withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), source).count() == 0, name
        result = stage(spark, odd, source)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == odd.columns
            wrong = F.exists(F.array(*[F.col(c) != own for c, own in clashing.items()]), lambda x: x)
            assert result.count() > 0 == result.where(wrong).count(), name
