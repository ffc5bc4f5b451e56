"""Text operators on small documents made up for the tests, odd ones included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from layerhouse.llm import (byte_pairs, encoding, language, licences, packing, page_text, quality, simhash,
                            token_files)

SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="module")
def texts():
    """Documents with nulls, blanks, repeats, a very long text and unusual characters."""
    long = " ".join(f"word{i % 977} is {i}" for i in range(40_000))
    return [None, "", " ", "\n", "a", "One two three", "One two three", "A  b   c\t\td \n e", "it's <|endoftext|> done's",
            "Übung macht den Meister, été!", "日本語のテキスト 漢字", " \x1c x y　z", "x" * 3000, long,
            "Released under the MIT License.", "12 + 30 = 42; 7 * 6 = 42"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, float(i)) for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    path = os.path.join(folder, name)
    made = Tokenizer.from_file(path)
    made.encode_special_tokens = True
    return path, lambda t: [*made.encode(t or "", add_special_tokens=False).ids, 0]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 24, 31, 32])
def test_packed_ids_round_trip(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 7, 8, 9, 501):
        ids = rng.integers(0, 2 ** bits, n, dtype=np.uint64).astype(np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-n * bits // 8)
        assert np.array_equal(token_files.unpack(packed, bits, 0, n), ids)
        assert np.array_equal(token_files.unpack(packed, bits, n // 3, n // 2), ids[n // 3:n // 3 + n // 2])


def test_token_files_hold_every_document_in_order(spark, documents, empty, texts, tmp_path):
    path, encode = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(documents, str(tmp_path / "set"), path)
    got = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "set")).collect()), key=lambda r: r[1])
    want, start = [], 0
    for i in sorted([*range(len(texts)), 5]):
        ids = encode(texts[i])
        want.append((i, start, len(ids), checksum(ids)))
        start += len(ids)
    assert got == want
    assert token_files.read_range(spark, str(tmp_path / "set"), 9).tolist() == encode(texts[9])
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_once(documents, empty, texts):
    path, encode = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, capacity=64).collect()
    want = [(i, k // 64, k, len(ids[k:k + 64]), np.array(ids[k:k + 64], dtype="<u4").tobytes())
            for i in [*range(len(texts)), 5] for ids in [encode(texts[i])] for k in range(0, len(ids), 64)]
    assert sorted((*r[:4], bytes(r.ids)) for r in rows) == sorted(want)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_packing_of_lengths_is_optimal(seed):
    rng = np.random.default_rng(seed)
    sizes = sorted(rng.integers(2, 11, size=8).tolist(), reverse=True)

    def fewest(left, bins):
        if not left:
            return len(bins)
        options = [bins[:i] + (b + left[0],) + bins[i + 1:] for i, b in enumerate(bins) if b + left[0] <= 12]
        return min(fewest(left[1:], tuple(sorted(o))) for o in {*options, (*bins, left[0])})

    counts = {n: sizes.count(n) for n in sizes}
    made = packing.pack_lengths(counts, 12)
    used: dict[int, int] = {}
    for times, filling in made:
        assert sum(n * each for n, each in filling) <= 12
        for n, each in filling:
            used[n] = used.get(n, 0) + times * each
    assert used == counts
    assert sum(times for times, _ in made) == fewest(tuple(sizes), ())


def test_byte_pairs_match_the_reference_encoder(documents, empty, texts):
    import tiktoken

    path, _ = tokenizer("byte_bpe_50k.json")
    path = path.replace("byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path),
                              special_tokens={})
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(documents, path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_pairs.encode_texts(empty, path).count() == 0


def test_prefix_encoding_follows_appends_and_edits():
    words = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca", b"abca", b"bb"]
    encoder = byte_pairs.PrefixEncoder({t: i for i, t in enumerate(words)})
    rng = np.random.default_rng(0)
    make = lambda n: bytes(rng.choice(list(b"abc"), size=n).tolist())
    for _ in range(300):
        first, more, new = make(rng.integers(0, 20)), make(rng.integers(0, 9)), make(rng.integers(0, 4))
        piece, last = encoder.append(*encoder.append(b"", [], first), more)
        assert encoder.ids(piece, last) == encoder._merge(piece, encoder._all)
        a, b = sorted(rng.integers(0, len(piece) + 1, size=2))
        edited, changed = encoder.replace(piece, last, a, b, new)
        assert edited == piece[:a] + new + piece[b:]
        assert changed == encoder.append(b"", [], edited)[1]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashed = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_simhash_groups_match_comparing_all_pairs(spark, documents, empty, texts):
    base = [f"w{i}" for i in range(300)]
    more = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 300, 10)]  # made-up near copies
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string")
    both = documents.select("doc_id", "text").union(rows)
    every = dict(enumerate(texts)) | {100 + i: t for i, t in enumerate(more)}
    marks = {i: plain_fingerprint(t) for i, t in every.items()}
    group = {i: i for i in marks}
    while True:
        new = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
        if new == group:
            break
        group = new
    got = simhash.near_duplicates(both).collect()
    assert len(got) == len(every) + 1
    for r in got:
        assert (int(r.fingerprint, 16), r.component_id) == (marks[r.doc_id], group[r.doc_id])
    assert len({group[i] for i in range(100, 130)}) < 30
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 7])
def test_close_fingerprints_are_all_joined(spark, bits):
    rng = np.random.default_rng(bits)
    base = rng.integers(0, 2 ** 63, size=40, dtype=np.int64)
    near = [int(v) ^ sum(1 << int(b) for b in rng.choice(63, size=bits, replace=False)) for v in base]
    rows = spark.createDataFrame([(v,) for v in {*base.tolist(), *near}], "fingerprint long")
    links = {frozenset(map(int, r)) for r in simhash.link_fingerprints(rows, bits).collect()}
    assert links == {frozenset((int(a), b)) for a, b in zip(base, near) if a != b}


def test_marginals_match_summing_over_all_labellings():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, change, first = rng.normal(size=(300, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    start = np.isin(np.arange(300), [0, 5, *range(9, 300, 4)])
    got = language.marginals(scores, start, change, first)
    for at, stop in zip(np.flatnonzero(start), [*np.flatnonzero(start)[1:], 300]):
        want = np.zeros((stop - at, 3))
        for y in product(range(3), repeat=stop - at):
            weight = np.exp(first[y[0]] + sum(scores[at + i, k] for i, k in enumerate(y))
                            + sum(change[a, b] for a, b in zip(y, y[1:])))
            want[np.arange(stop - at), y] += weight
        assert np.allclose(got[at:stop], want / want.sum(axis=1, keepdims=True))


def test_languages_are_told_apart(spark, documents, empty):
    sets = {"aa": ["kato", "mika", "soto", "ruka"], "bb": ["schelt", "brunft", "knapp", "zwist"]}  # invented languages
    rng = np.random.default_rng(0)
    say = lambda name, n: " ".join(rng.choice(sets[name], size=n))
    train = spark.createDataFrame([(say(n, 30), n) for n in sets for _ in range(30)], "text string, lang string")
    model = language.learn_languages(train.union(spark.createDataFrame([(None, "aa"), ("kato", None)], train.schema)))
    tests = spark.createDataFrame([(1, say("aa", 9)), (2, say("bb", 9)), (3, say("aa", 20) + " " + say("bb", 5)),
                                   (4, None), (5, "12 !"), (6, "")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(tests, model).collect()}
    assert [got[i][0] for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[1][1] > 0.9 and 0.6 < got[3][1] < 0.95 and got[4][1] == 0
    assert {r.doc_id for r in language.keep_known_language(tests, model).collect()} == {1, 2, 3}
    assert language.predict_languages(documents, model).count() == documents.count()
    nothing = language.learn_languages(empty)
    assert {r.lang_pred for r in language.predict_languages(tests, nothing).where("doc_id > 3").collect()} == {"und"}


def test_texts_in_several_known_languages_stay(spark, empty):
    sets = {name: [f"{name}{v}{name[::-1]}" for v in "aeiou"] for name in ("kr", "st", "pl", "gn")}  # invented languages
    rng = np.random.default_rng(0)
    say = lambda name, n: " ".join(rng.choice(sets[name], size=n))
    model = language.fit([say(n, 30) for n in sets for _ in range(30)], [n for n in sets for _ in range(30)])
    tests = spark.createDataFrame([(1, " ".join(say(n, 20) for n in sets)), (2, "日本語 漢字"), (3, "12 !"), (4, None)],
                                  "doc_id long, text string")
    assert model.predict([tests.first().text])[1][0] < 0.35
    assert {r.doc_id for r in language.keep_known_language(tests, model).collect()} == {1}
    nothing = language.learn_languages(empty)
    assert {r.doc_id for r in language.keep_known_language(tests, nothing).collect()} == {1, 2}


def test_quality_rules_learn_labels(spark, documents, empty):
    rng = np.random.default_rng(0)
    good = lambda: " ".join(f"w{i}" for i in rng.integers(0, 500, size=40)) + "."
    bad = lambda: " ".join(["SPAM!!"] * int(rng.integers(5, 40)))  # made-up junk
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(quality.with_statistics(df.where("doc_id < 200"), "text", "s"), "s")
    scored = quality.score_quality(quality.with_statistics(df.where("doc_id >= 200"), "text", "s"), "s", model)
    assert all(r.predicted == (r.doc_id % 3 > 0) and 0 <= r.score <= 1 for r in scored.collect())
    assert len(model.rules) < 60
    kept = quality.keep_good(df.withColumnRenamed("quality", "statistics"), model)
    assert kept.columns == ["doc_id", "text", "statistics"] and kept.count() == 200
    every = quality.score_quality(quality.with_statistics(documents, "text", "s"), "s", model)
    assert every.where("score is null").count() == 0 and every.count() == documents.count()
    assert quality.learn_quality(quality.with_statistics(empty.withColumn("quality", empty.doc_id), "text", "s"),
                                 "s").rules == []


def test_licences_are_found_in_place(spark, empty):
    notice = licences.NOTICES["bsd"].replace("[", "").replace("]", "")
    texts = ["Released UNDER the MIT-License, under the mit\nlicense", "apache license, version 2.0", "cc by-nc 4", None,
             "the mit license", f"x {notice}.", "mit mit under the the mit license mit", "É under the mit licenseé", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(df).collect()}
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(texts):
        words = lower(text)
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min((k for k, _ in places), default=None), max((k for k, _ in places), default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert (got[5].labels, got[5].score) == ("bsd", 1.0)
    assert licences.scan_licences(empty).count() == 0


def test_published_gnu_wordings_are_found(spark):
    header = ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {} "
              "Public License as published by\n * the Free Software Foundation, either version {} of the License, or\n"
              " * (at your option) any later version.")
    texts = {
        header.format("General", 3): "gpl-3", header.format("General", 2).replace(", either", "; either"): "gpl-2",
        header.format("Lesser General", "2.1"): "lgpl-2.1", header.format("Lesser General", 3): "lgpl-3",
        header.format("Library General", 2): "lgpl-2", header.format("Lesser General", 2): "lgpl-2",
        header.format("Affero General", 3): "agpl-3",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007": "gpl-3",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n": "gpl-2",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n": "lgpl-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n": "agpl-3",
        "it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.": "gpl-2",
        "Under the GNU General Public License version 3.": "gpl-3",
        "Secondary License means the GNU General Public License, Version 2.0, or any later version.": ""}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licences.scan_licences(df).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_other_published_notices_are_found(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": "cc-by-nc-nd",
        "Licensed under CC BY-SA": "cc-by-sa",
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "Eclipse Public License - v 2.0": "epl-2", "the Eclipse Public License v1.0 applies": "epl-1",
        "a creative commons attribution": "", "spdx license identifier": ""}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licences.scan_licences(df).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li><a "
            "href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies on this site.</div><article><h1>"
            "Big &amp; small</h1><p>First <b>bold</b> line\n here<p>Er.</p><script>var x='</p>'</script><p>Last&nbsp;one."
            "</article><section class='comments'><p>I liked this a lot, thanks to all of you.</p></section><footer>(c) us"
            "</footer>")  # made up
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, page[:-400])], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(df).collect()}
    assert got[1] == "Big & small First bold line here Er. Last one."
    assert got[2] == got[3] == ""


@pytest.mark.parametrize("inside", [
    "<svg viewBox='0 0 1 1'/>", "<svg><title>Icon</svg>", "<svg><title/><path d='M0'/></svg>", "<button>", "<select>", "<object>",
    "<button-group>", "<title-bar></title-bar>", "<script src='a'></script >", "<style></style\n>"])
def test_text_after_any_element_stays(inside):
    page = f"<body><article><h1>Head</h1><p>First line of it.</p>{inside}<p>Second line of it.</p></article></body>"
    assert page_text.page_model().extract([page]) == ["Head First line of it. Second line of it."]


def test_names_in_long_start_tags_count():
    long = f"data-state='{'x' * 600}'"
    page = (f"<body><div {long} class='article-content'><h1>Head</h1><p>{'A line of it. ' * 9}</p></div>"
            f"<div {long} class='cookie-notice'><p>{'We use cookies here. ' * 9}</p></div></body>")  # made up
    assert page_text.page_model().extract([page]) == ["Head" + " A line of it." * 9]


def test_formulas_are_text():
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold for all of it.</p></article>"
    assert page_text.page_model().extract([page]) == ["Let x=2 hold for all of it."]


def test_tree_marginals_match_summing_over_all_kinds():
    from itertools import product

    page = page_text.parse("<div><p>a</p><ul><li>b</li><li>c</li></ul></div>")
    rng = np.random.default_rng(0)
    tree = page_text.Trees([page, page], {})
    own, pairs = np.tile(rng.normal(size=len(page.parents)), 2), rng.normal(size=(2, 2))
    want, total = np.zeros(len(page.parents)), 0.0
    for y in product((0, 1), repeat=len(page.parents)):
        weight = np.exp(sum(own[i] * k for i, k in enumerate(y))
                        + sum(pairs[y[p], y[i]] for i, p in enumerate(page.parents) if p >= 0))
        want, total = want + weight * np.array(y), total + weight
    assert np.allclose(tree.marginals(own, pairs)[0], np.tile(want / total, 2))




@pytest.mark.parametrize(("name", "keep_space"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_stored_parts_give_the_tokenizer_s_ids(name, keep_space):
    path, whole = tokenizer(name)
    encode = encoding.file_encoder(path, keep_space)
    for text in ["", " ", "Plain words, twice; plain words!", "É È, ÿß. ª º µ ÀÉ×÷", "éa x.́ Á b", "I'LL don't",
                 "  two  spaces ", "<|endoftext|> x", "a.. b?! c...\nd\te", "İI ı 中文 a1b2 \U0001f600"]:
        assert [*np.frombuffer(encode(text), dtype="<u4"), 0] == whole(text)


def test_packing_search_ends_on_hard_lengths():
    counts = {n: 1 + n % 3 for n in range(300, 2000, 7)}
    packed = packing.pack_lengths(counts, 2048, tries=2_000)
    used = Counter()
    for times, filling in packed:
        assert sum(n * each for n, each in filling) <= 2048
        used.update({n: each * times for n, each in filling})
    assert used == counts


PARAGRAPH = "<p>" + " ".join(["river"] * 43) + " x.</p>"


@pytest.mark.parametrize("main,words", [
    ("river " * 440, 440), (PARAGRAPH * 5, 220), (f"<div>{PARAGRAPH * 3}</div>", 132),
    ("<article><header><h1>Title of it</h1></header><p>" + "river " * 21 + "</p><p>" + "water " * 20 + "</p></article>", 44),
    (f"<article>{PARAGRAPH * 2}<button>Click me</button><noscript>Turn it on</noscript></article>", 88)])
def test_articles_without_usual_wrappers_are_found(main, words):
    page = ("<html><body><header><h1>My site</h1><p>Daily things</p></header><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            f"{main}<footer>Copyright 2024, all rights reserved</footer></body></html>")
    assert len(page_text.page_model().extract([page])[0].split()) == words


def test_expected_changes_equal_every_path():
    rng = np.random.default_rng(4)
    scores, change, first = rng.normal(size=(5, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    start = np.array([True, False, False, True, False])
    got = np.zeros((3, 3))
    language.marginals(scores, start, change, first, got)
    want = np.zeros((3, 3))
    for part in (range(3), range(3, 5)):
        total, seen = 0.0, np.zeros((3, 3))
        for path in np.ndindex(*(3,) * len(part)):
            weight = np.exp(first[path[0]] + sum(scores[w, p] for w, p in zip(part, path))
                            + sum(change[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for a, b in zip(path, path[1:]):
                seen[a, b] += weight
        want += seen / total
    assert np.allclose(got, want)


def test_passages_in_two_languages_are_told_apart(spark):
    # Two languages made up for the test.
    rng = np.random.default_rng(2)
    sets = {"aa": ["kato", "kali", "kamo", "kasu", "kane"], "bb": ["wirx", "worx", "wexx", "wanx", "wulx"]}
    say = lambda name, n: " ".join(rng.choice(sets[name], n))
    model = language.fit([say(n, 30) for n in sets for _ in range(30)], [n for n in sets for _ in range(30)])
    df = spark.createDataFrame([(1, f"12 {say('aa', 20)} 7 {say('bb', 30)} !"), (2, None), (3, "1 2")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in language.language_spans(df, model).collect()}
    assert got == {1: [("aa", 0, 21), ("bb", 22, 52)], 2: [], 3: []}
