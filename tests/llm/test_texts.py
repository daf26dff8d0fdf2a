"""Languages, licences, token counts, packing and benchmark passages on small rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spreadledger.llm import language_id
from spreadledger.llm.decontamination import contaminated
from spreadledger.llm.licences import KNOWN, MARKS, licences
from spreadledger.llm.packing import bucket_bounds, pack
from spreadledger.llm.token_counts import token_counts, token_starts
from tests.conftest import data_dir

DOCS = "doc_id long, text string"


def test_language_gradients_match_differences():
    model = language_id.train({"a": ["abc def"], "b": ["xyz uvw"]}, size=3, steps=1, batch=4)
    words, labels = np.frombuffer(b"abcxyzdef", np.uint8).reshape(3, 3), np.array([0, 1, 0])
    for layer in (model.ahead, model.back):
        layer.from_bytes, layer.from_state = layer.from_bytes.astype(float), layer.from_state.astype(float)
    model.output = model.output.astype(float)

    def loss():
        return -np.log(model.probabilities(words)[:, np.arange(3), labels]).mean()

    fitted = [model.ahead.from_bytes, model.ahead.from_state, model.back.from_bytes, model.back.from_state, model.output]
    for weights, gradient in zip(fitted, language_id._gradients(model, labels, words), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = weights[at]
        weights[at] = kept + 1e-2
        above = loss()
        weights[at] = kept - 1e-2
        difference = (above - loss()) / 2e-2
        weights[at] = kept
        assert difference == pytest.approx(gradient[at], rel=0.05, abs=1e-4)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.filter(~held_out), documents_per_language=60)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 %%")], DOCS)
    rows = docs.filter(held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    found = language_id.identify(rows.unionByName(odd.withColumn("lang", F.lit("und"))), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id < 0)
    assert language_id.identify(odd, None).filter("lang_pred = 'und'").count() == 3


def test_licences(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT"""
    endorsement = """
3. Neither the name of Acme, Inc. nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific
   prior written permission.
"""
    advertising = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by Acme, Inc.
"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so{}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
    conditions = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
"""
    boost = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works"""
    zlib = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    cases = {
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(endorsement): ["BSD-3-Clause"],
        bsd.format(endorsement.replace("Acme, Inc.", "Acme and Others, " * 300)): ["BSD-3-Clause"],
        bsd.format(advertising + endorsement.replace("3.", "4.")): ["BSD-4-Clause"],
        mit.format(conditions): ["MIT"],
        mit.format("."): ["MIT-0"],
        boost: ["BSL-1.0"],
        "Boost Software License - Version 1.0 - August 17th, 2003": ["BSL-1.0"],
        "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)": ["BSL-1.0"],
        zlib: ["Zlib"],
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007": ["OFL-1.1"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": ["CC-BY-NC-ND-3.0"],
        "Licensed under CC BY-SA 2.5.": ["CC-BY-SA-2.5"],
        "Creative Commons Legal Code\n\nAttribution-ShareAlike 3.0 Unported": ["CC-BY-SA-3.0"],
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License": ["CC-BY-ND-4.0"],
        "This project uses the MIT license.": ["MIT"],
        "It uses the Apache License, Version 2.0.": ["Apache-2.0"],
        "She uses the MIT library. It never uses the MIT license.": [],
        f"attach the following notices to the program. {'It is safest to do so. ' * 100}\n{gpl}": [],
        f"attach the following notices to the program.\n{gpl}\nReleased under the MIT License.\n{gpl}": ["GPL-3.0-or-later", "MIT"],
        "Some prose.\nLicensed under CC BY-NC 4.0.\nMore.": ["CC-BY-NC-4.0"],
        "Released under the MIT License. This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0", "MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        f"# License\nReleased under the MIT License.\n\n{gpl}": ["GPL-3.0-or-later", "MIT"],
        f"Released under the MIT License\n{gpl}": ["GPL-3.0-or-later", "MIT"],
        f"Released under the ISC license\n\n{bsd.format('')}": ["BSD-2-Clause", "ISC"],
        "Licensed under the MIT License (see LICENSE).": ["MIT"],
        "This open source project is licensed under the MIT License.": ["MIT"],
        "Dual licensed under MIT or Apache-2.0": ["Apache-2.0", "MIT"],
        "Distributed under\nGPLv3.": ["GPL-3.0"],
        gpl.replace("General", "Affero General"): ["AGPL-3.0-or-later"],
        gpl.replace("General", "Lesser General").replace("version 3", "version 2.1"): ["LGPL-2.1-or-later"],
        "Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/": ["Apache-2.0"],
        f"GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nattach the following notices to the program.\n{gpl}": ["GPL-3.0"],
        "Mozilla Public License Version 2.0\n=====\n\n1. Definitions\n": ["MPL-2.0"],
        "This is not licensed under the MIT License. It was published under MIT supervision.": [],
        "He had a licence to drive.": [],
        "": [],
        None: [],
    }
    found = licences(spark.createDataFrame(list(enumerate(cases)), DOCS)).collect()
    assert {r.doc_id: r.licences for r in found} == dict(enumerate(cases.values()))
    plan = licences(spark.createDataFrame([(1, "x")], DOCS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert spark.createDataFrame([(k,) for k in KNOWN], "s string").filter(~F.col("s").rlike(MARKS)).count() == 0


def test_token_counts(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b <|endoftext|>  c  ", "", None, "x" * 3000 + " y" * 5000, "\n\n", f"one{chr(0xA0)} two{chr(0x3000)}x \n z", "it's  '  's", "äöü 日本"]
    found = token_counts(spark.createDataFrame(list(enumerate(odd)), DOCS)).collect()
    want = [len(tokenizer.encode(x or "", add_special_tokens=False).ids) for x in odd]
    assert [r.n_tokens for r in sorted(found, key=lambda r: r.doc_id)] == want
    assert [r.n_bytes for r in sorted(found, key=lambda r: r.doc_id)] == [len((x or "").encode()) for x in odd]
    text = " ".join(x or "" for x in odd[::-1]) * 2
    for chunk, overlap in ((50, 2), (1000, 5), (5000, 50)):
        assert (token_starts(tokenizer, text, chunk, overlap) == token_starts(tokenizer, text, len(text))).all()


def test_token_counts_of_a_huge_text_and_of_no_rows(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(["the ", "ing", "  ", "\n", "é", "x1 ", "word. ", "日本"], 700_000).tolist())
    docs = spark.createDataFrame([(1, text, 5), (2, "a b", 6)], "doc_id long, text string, n_tokens long")
    found = {r.doc_id: r.n_tokens for r in token_counts(docs).collect()}
    assert found == {1: len(tokenizer.encode(text, add_special_tokens=False)), 2: 2}
    assert token_counts(docs.limit(0)).collect() == []


def test_bucket_bounds_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(40):
        histogram = np.concatenate([[0], rng.integers(0, 4, 11)])
        lengths = np.flatnonzero(histogram)

        def padded(bounds):
            return sum(histogram[n] * min(b for b in bounds if b >= n) for n in lengths)

        for n_buckets in (1, 2, 4) if len(lengths) else ():
            choices = [(*c, lengths[-1]) for k in range(n_buckets) for c in itertools.combinations(lengths[:-1], k)]
            found = bucket_bounds(histogram, n_buckets)
            assert len(found) <= n_buckets and padded(found) == min(map(padded, choices))


def test_packing_keeps_every_token(spark):
    counts = [(i, i * 7 % 300) for i in range(400)] + [(400, None), (401, 5000)]
    rows = pack(spark.createDataFrame(counts, "doc_id long, n_tokens long"), max_tokens=256, n_buckets=4, batch_tokens=1024).collect()
    assert sum(r.n_tokens for r in rows) == sum(n or 0 for _, n in counts)
    batches = {}
    for r in rows:
        assert (r.batch_id is None) == (r.n_tokens == 0)
        batches.setdefault(r.batch_id, []).append(r.padded_to)
    assert all(len(set(x)) == 1 and sum(x) <= 1024 for x in batches.values())
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_benchmark_passages(spark):
    passage = [f"b{i}" for i in range(20)]
    swapped = [w if i % 9 else "other" for i, w in enumerate(passage)]
    half = passage[:10] + [f"x{i}" for i in range(10)]
    docs = [(1, passage), (2, ["in", *swapped, "out"]), (3, half), (4, ["tiny", "One"]), (5, ["none"])]
    rows = [(i, " ".join(words).upper() if i == 1 else " ".join(words)) for i, words in docs] + [(6, None), (7, "")]
    benchmark = spark.createDataFrame([(10, " ".join(passage)), (11, "tiny one"), (12, None), (13, "")], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_matched) for r in found} == {(1, 10, 20), (2, 10, 17), (4, 11, 2)}
    assert contaminated(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [7, 10, 12, 16, 20, 45])
def test_benchmark_passages_with_substituted_words(spark, size):
    passage = [f"w{i}" for i in range(size)]
    rng = np.random.default_rng(size)
    places = [set(range(i, size, 5)[: size // 5]) for i in range(5)] + [set(rng.permutation(size)[: size // 5].tolist()) for _ in range(300)]
    places = [x for x in places if len(x) == size // 5]
    docs = [(i, " ".join(["before", *("other" if k in x else w for k, w in enumerate(passage)), "after"])) for i, x in enumerate(places)]
    more = " ".join("other" if k <= size // 5 else w for k, w in enumerate(passage))
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = contaminated(spark.createDataFrame([*docs, (-1, more)], DOCS), benchmark).collect()
    assert {(r.doc_id, r.n_matched) for r in found} == {(i, size - size // 5) for i, _ in docs}
