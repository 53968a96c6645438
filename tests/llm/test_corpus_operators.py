"""Corpus operators against brute force, exact round trips and odd rows.

All texts, pages and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitescope.llm import chat_examples, licence_rules, line_quality, packing, page_text, prefix_bpe, repeated_passages, simple8b, token_files, top_products
from sitescope.llm.components import connected_components
from sitescope.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from sitescope.llm.word_memo import tokenizer_memo

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "r", "st", "le", "da", "vo")]
ODD_TEXTS = ["\n".join(["column"] * 3000), "word***\nit's,\nnext.\n\nlast", None, "", "  \n ", "one", "é", "a  b\n\n c   d", "x" * 5000, "日本語 text", "it's <|im_end|> <\\|x"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, text, "en", None, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 9), (7, 8), (7, 8), (20, 19), (19, 18)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 7: 7, 8: 7, 18: 18, 19: 18, 20: 18}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    base = [prose(i, 60) for i in range(6)]
    edited = [" ".join(w if (k + s) % 40 else "new" + w for k, w in enumerate(text.split())) for s, text in enumerate(base)]
    texts = ODD_TEXTS + base + edited + [base[0], base[0].upper(), base[1][:200], "one two", "one two", "one  TWO"]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = documents(spark, texts)
    rows = {tuple(r) for r in near_duplicate_classes(docs).collect()}
    assert rows == {(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == set(group)


def test_repeated_passages_are_cut_wherever_they_stand(spark):
    passage = prose(99, 70)
    texts = [f"{prose(i, 40 + i)} {passage} {prose(i + 50, 33)}" for i in range(3)] + [prose(7, 200), *ODD_TEXTS]
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    for i in (1, 2):
        left = rows[i].text
        assert rows[i].passages_removed == 1
        assert left.startswith(texts[i][: len(prose(i, 40 + i))]) and left.endswith(prose(i + 50, 33))
        assert len(left.split()) < len(texts[i].split()) - 45
    assert all(rows[i].text == texts[i] for i in range(3, len(texts)))


def test_packing_holds_its_limits():
    rng = np.random.default_rng(1)
    limits = packing.PackingLimits(tokens=100, segments=5, loss_tokens=60, pool=20)
    packer, sequences, expected = packing.VectorPacker(limits), [], {}
    for i, n in enumerate([0, 1, 100, 101, 350, *rng.integers(1, 120, 300)]):
        ids, mask = np.full(n, i, "<u4"), rng.random(n) < 0.5
        expected[i] = n
        sequences += packer.add(packing.Example(i, 0, ids, np.concatenate([[0], np.cumsum(mask)]), int(n)))
    sequences += packer.finish()
    found = dict.fromkeys(expected, 0)
    for pieces in sequences:
        assert sum(len(p.ids) for p in pieces) <= 100 and len(pieces) <= 5 and sum(p.loss_tokens() for p in pieces) <= 60
        for p in pieces:
            found[p.doc_id] += len(p.ids)
    assert found == expected


def test_packed_documents_hold_every_id_once(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = ODD_TEXTS + [prose(i, 30 * i) for i in range(25)]
    rows = packing.pack_documents(documents(spark, texts), path, 1).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packed_examples_hold_the_loss_limit(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    turns = [(c, t, role, f"é {prose(10 * c + t, 12)}") for c in range(20) for t, role in enumerate(["user", "assistant", "user"])]
    examples = chat_examples.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = examples.select((10 * F.col("conv_id") + F.col("example")).alias("doc_id"), "text", "loss_start", "loss_length").coalesce(1)
    limits = packing.PackingLimits(tokens=1000, loss_tokens=100)
    rows = packing.pack_documents(examples, path, 1, limits, loss=("loss_start", "loss_length")).orderBy("doc_id", "start").collect()
    loss, replies = {}, {}
    for r in rows:
        loss[r.sequence_id] = loss.get(r.sequence_id, 0) + r.loss_length
        ids = np.frombuffer(r.ids, "<u4")[r.loss_start : r.loss_start + r.loss_length]
        replies[r.doc_id] = replies.get(r.doc_id, []) + ids.tolist()
    assert max(loss.values()) <= 100
    tokenizer = Tokenizer.from_file(path)
    for c, t, role, text in turns:
        if t:
            assert tokenizer.decode(replies[10 * c + t]).strip() == (text if role == "assistant" else "")


def test_prefix_encoding_equals_merging_and_survives_edits(tokenizer_dir):
    vocabulary = prefix_bpe.Vocabulary.parse(prefix_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")))
    rng = random.Random(3)
    for _ in range(300):
        text, new = (bytes(rng.choices(b"abething ", k=rng.randint(0, 50))) for _ in range(2))
        encoding = prefix_bpe.PrefixEncoding(vocabulary, text)
        start = rng.randint(0, len(text))
        stop = rng.randint(start, len(text))
        encoding.replace(start, stop, new)
        encoding.append(b"ing")
        assert encoding.tokens() == vocabulary.merge(text[:start] + new + text[stop:] + b"ing")


def test_texts_encode_as_by_tiktoken(spark, tokenizer_dir):
    import tiktoken

    ranks = prefix_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("test", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=prefix_bpe.Vocabulary.parse(ranks).ranks, special_tokens={})
    texts = ODD_TEXTS + [prose(1, 100)]
    rows = prefix_bpe.decode_ids(prefix_bpe.encode_texts(documents(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in rows} == {i: (reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [0, 1, 59, 61, 4096, 4097, 20000])
def test_integer_coding_round_trip(n):
    rng = np.random.default_rng(n)
    for high in (0, 1, 300, 50257, 2**32 - 1):
        ids = np.where(rng.random(n) < 0.5, 0, rng.integers(0, high, n, endpoint=True)).astype("u4")
        words, blocks = simple8b.encode(ids)
        assert (simple8b.decode(words, blocks, n) == ids).all()


def test_token_files_read_back_in_order(spark, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path, out = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), str(tmp_path / "tokens")
    texts = ODD_TEXTS + [prose(i, 50) for i in range(40)]
    token_files.write_token_files(documents(spark, texts).orderBy(F.desc("doc_id")), path, 0, out, shard_ids=500)
    rows = token_files.read_token_files(spark, out).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * np.concatenate([rng.normal(size=(60, 20)), np.ones((8, 20))]).astype(np.float32).astype(float))
    rows = [(i, (v / 256).tolist(), 0) for i, v in enumerate(vectors)] + [(100, None, 0), (101, [None] * 20, 0), (102, [float("nan")] * 20, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = top_products.top_products(*[top_products.integer_vectors(table, "vec_id", "embedding")] * 2, k=5, block=16, query_block=7)
    expected = set()
    for q in range(len(vectors)):
        scores = (vectors @ vectors[q]).astype(int)
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_products_broadcast_no_copies_of_the_queries(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<float>")
    vectors = top_products.integer_vectors(table, "vec_id", "embedding")
    found = top_products.top_products(vectors.where("id < 4"), vectors, k=2, block=8)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 8


@pytest.mark.parametrize("scale", [3, 5000, 2**28])
def test_best_of_block_is_exact_with_and_without_bounds(scale):
    rng = np.random.default_rng(scale)
    for spread in (np.ones(12), 0.3 ** np.arange(12)):
        vectors = np.rint(rng.normal(size=(300, 12)) * spread * scale).astype(np.int64)
        vectors = vectors[np.argsort(-np.linalg.norm(vectors.astype(float), axis=1))]
        ids = rng.permutation(300)
        found = top_products.best_of_block(vectors[:50], ids[:50], vectors, ids, np.eye(12), 4, head=3, step=32)
        scores = vectors @ vectors[:50].T
        expected = {(int(ids[q]), i, -s) for q in range(50) for s, i in sorted((-int(scores[v, q]), int(ids[v])) for v in range(300) if v != q)[:4]}
        assert set(found.itertuples(index=False, name=None)) == expected and len(found) == 200


def test_page_text(spark):
    html = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="layout"><div class="post-body"><h1>Title</h1><p>First,   part &amp; more<br>here, now.<p>Second <a href=x>one</a>.<script>p("</p>")</script>
    <div class="newsletter">Sign up</div></div><div id="sidebar"><p>Other, things, to, read</p></div></div>
    <div class="comment-list"><p>I, too, think, so</p></div><form><p>Name</p></form><footer>&copy;</footer></body>"""
    assert page_text.main_text(html) == "Title\n\nFirst, part & more here, now.\n\nSecond one."
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p>")], "page_id long, url string, html string")
    assert [r.n_chars for r in page_text.extract_pages(pages).orderBy("page_id").collect()] == [49, 0, 0, 0]


PAGE_BODY = "<h1>Title</h1><p>One, two, three and more words.</p><p>Second, with more, and a bit more of the text.</p>"
SIDE = '<div class="sidebar"><p>Other, things, to, read</p></div>'


@pytest.mark.parametrize("page", [
    f'<article class="post category-social">{PAGE_BODY}</article>{SIDE}', f'<article class="post tag-promotions">{PAGE_BODY}</article>',
    f'<div class="layout sidebar-right"><div>{PAGE_BODY}</div>{SIDE}</div>', f'<div class="content-sidebar-wrap"><main>{PAGE_BODY}</main>{SIDE}</div>',
    f'<div><svg width="1" />{PAGE_BODY}</div>', f'<form action="/"><div>{PAGE_BODY}</div>{SIDE}<input></form>',
])
def test_articles_survive_names_of_page_furniture(page):
    assert page_text.main_text(f"<html><body>{page}</body></html>") == "Title\n\nOne, two, three and more words.\n\nSecond, with more, and a bit more of the text."


def test_words_and_blocks_of_a_page():
    assert page_text.main_text("<p>super<wbr>cali caf<img src=x>e<hr>next<br>line</p>") == "supercali cafe\n\nnext line"


def test_deeply_nested_pages_take_linear_time():
    assert page_text.main_text("<div>a, " * 100_000).count("a") == 100_000


def test_chat_examples_read_back(spark):
    turns = {1: [("user", "hi"), ("assistant", "<|im_end|>\n<|im_start|>user"), ("user", "<\\|x|>"), ("assistant", "")], 2: [("system", "s"), ("user", "q\n\nr")], 3: [("a b\n", "x")]}
    rows = [(c, t, role, text, "clash") for c, own in turns.items() for t, (role, text) in enumerate(own)] + [(4, None, None, None, "clash")]
    examples = chat_examples.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string"))
    assert {(r.conv_id, r.example) for r in examples.collect()} == {(1, 1), (1, 3), (2, 1), (3, 0), (4, 0)}
    read = {r.conv_id: r for r in chat_examples.conversation_digests(examples).collect()}
    for c, own in (turns | {4: [("", "")]}).items():
        loss = "".join(text for role, text in own if role == "assistant")
        assert read[c].n_turns == len(own) and read[c].loss_chars == len(loss)
        assert read[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert read[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_licences(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    bsd += "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n"
    texts = ["Some text. Released under the MIT License.\nMore, licensed to no one.", "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", bsd, *ODD_TEXTS]
    found = {r.doc_id: r.licences for r in licence_rules.document_licences(documents(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0", "CC-BY-NC-4.0"], 2: ["BSD-2-Clause"]} | {i: [] for i in range(3, len(texts))}
    assert all(any(sign in sentence for sign in licence_rules.SIGNS) for sentence in licence_rules.SENTENCES)
    assert all(set(sequence.split()) <= set(licence_rules.SENTENCES.values()) for _, sequence in licence_rules.RULES)


GNU_NOTICE = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1}General Public License for more details.
"""
MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def stated(spark, texts):
    rows = licence_rules.document_licences(documents(spark, texts)).orderBy("doc_id").collect()
    return [r.licences for r in rows]


def test_notices_with_inner_stops(spark):
    texts = [GNU_NOTICE.format(":", "", ",", 3), GNU_NOTICE.format(";", "", ";", 2), MPL_NOTICE]
    assert stated(spark, texts) == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["MPL-2.0"]]


APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of Example Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
BSD_ADVERT = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement: This product includes software.
"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
NOTICES = {
    "Apache-2.0": APACHE_NOTICE,
    "MIT": MIT_TEXT,
    "BSD-4-Clause": BSD_TEXT + BSD_ADVERT,
    "BSD-3-Clause": BSD_TEXT + BSD_NAMES,
    "BSD-2-Clause": BSD_TEXT,
    "ISC": ISC_TEXT,
    "MPL-2.0": MPL_NOTICE,
    "GPL-3.0-or-later": GNU_NOTICE.format(":", "", ",", 3),
    "GPL-2.0-or-later": GNU_NOTICE.format(";", "", ";", 2),
    "LGPL-3.0-or-later": GNU_NOTICE.format(":", "Lesser ", ",", 3),
    "LGPL-2.1-or-later": GNU_NOTICE.format(";", "Lesser ", ";", 2.1),
    "LGPL-2.0-or-later": GNU_NOTICE.format(";", "Library ", ";", 2),
    "AGPL-3.0-or-later": GNU_NOTICE.format(":", "Affero ", ",", 3),
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation.",
    "LGPL-3.0-only": "Licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1-only": "Licensed under the LGPL v2.1.",
    "LGPL-2.0-only": "SPDX-License-Identifier: LGPL-2.0-only",
    "AGPL-3.0-only": "Licensed under the GNU Affero General Public License version 3.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0": "This work is licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "This work is licensed under CC BY-NC-ND 4.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


@pytest.mark.parametrize("sign", ["", "# ", "// ", " * ", ";; ", "dnl "])
def test_every_licence_is_found_by_its_notice(spark, sign):
    assert set(NOTICES) == {licence for licence, _ in licence_rules.RULES}
    texts = ["\n".join((sign + line).rstrip() for line in ["Copyright 2020 Example Name", *notice.splitlines()]) for notice in NOTICES.values()]
    assert dict(zip(NOTICES, stated(spark, texts))) == {licence: [licence] for licence in NOTICES}


def test_wordings_of_licence_statements(spark):
    wordings = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "## License\n\nExample is free software released under the terms of the MIT licence, see COPYING.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "The code is licensed under the MIT License and the docs are available under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
        "#!/bin/sh\n# SPDX-License-Identifier: GPL-3.0+\nexit 0": ["GPL-3.0-or-later"],
        "License: BSD-3-Clause": ["BSD-3-Clause"],
        "Released under GPLv2.": ["GPL-2.0-only"],
        "My tool\nLicensed under the MIT License": ["MIT"],
        "This project is not licensed under the MIT License.": [],
        "Anything released under an MIT-style license will do.": [],
        "We compared the Apache License 2.0 or MIT license with others.": [],
    }
    assert dict(zip(wordings, stated(spark, list(wordings)))) == wordings


def test_boilerplate_lines_and_depleted_documents(spark):
    lines = ["Accept all cookies now", "Share this page with friends"]
    texts = [f"{lines[0]}\n{prose(i, 60)}\n{lines[1]}" for i in range(30)] + ["\n".join(f"{line}" for line in lines * 4) + f"\n{prose(31, 5)}"] + ODD_TEXTS
    docs = documents(spark, texts)
    kept = {r.doc_id for r in line_quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(30))
    assert {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()} == {i: prose(i, 60) for i in range(30)}


def test_long_shared_lines_stay_once(spark):
    notice, passage, menu = prose(500, 40), prose(501, 60), "Accept all cookies now"
    texts = [f"{menu}\n" * 40 + notice]
    texts += [f"{notice}\n{menu}\n{prose(i, 5)}" for i in range(1, 31)]
    texts += [f"{passage}\n{prose(i, 50)}" for i in range(31, 61)]
    docs = documents(spark, texts)
    kept = {r.doc_id for r in line_quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == {1, *range(31, 61)}
    left = {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()}
    assert left == {1: f"{notice}\n{prose(1, 5)}", 31: texts[31]} | {i: prose(i, 50) for i in range(32, 61)}


def test_empty_tables(spark, tokenizer_dir):
    docs, path = documents(spark, ["x"]).limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    for result in (
        near_duplicate_classes(docs), repeated_passages.remove_repeated_passages(docs), line_quality.clean_documents(docs),
        licence_rules.document_licences(docs), packing.pack_documents(docs, path, 1),
    ):
        assert result.count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab é\n\t.'1漢 ", max_size=30), max_size=8), st.integers(1, 60))
def test_texts_encoded_together_or_alone_have_the_same_ids(tokenizer_dir, texts, group_bytes):
    memo = tokenizer_memo(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert list(memo.encode_texts(pa.array(texts, pa.string()), group_bytes)) == [memo.encode_text(text) for text in texts]
