from __future__ import annotations

from pyspark.sql import functions as F

from payrisk.llm.licenses import NOTICES, find_notices


def test_notices_in_lines_and_paragraphs(spark):
    # Invented documents around well-known notices.
    mit = NOTICES[2][1].replace("without limitation ", "without limitation\n")
    rows = [(1, "Some text.\nreleased under the  MIT license\nMore."), (2, mit), (3, "The license was released under the bridge."), (4, None), (5, ""),
            (6, "Licensed under CC BY-NC 4.0."), (6, "Licensed under CC BY-NC 4.0."), (7, "a\n\nIntro\n" + "word " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("unit", F.lit("clash"))
    got = sorted((r.doc_id, r.unit, r.place, r.license) for r in find_notices(docs).collect())
    assert got == [(1, "line", 1, "MIT"), (2, "paragraph", 0, "MIT"), (6, "line", 0, "CC-BY-NC-4.0"), (6, "line", 0, "CC-BY-NC-4.0")]
    assert find_notices(docs.limit(0)).count() == 0


def test_every_notice_finds_itself(spark):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(NOTICES)], "doc_id long, text string")
    assert {r.doc_id: (r.license, r.dice) for r in find_notices(docs).collect()} == {i: (n, 1.0) for i, (n, _) in enumerate(NOTICES)}


def test_notices_among_other_sentences_and_in_full(spark):
    # Invented documents around well-known notices.
    full = {name: text for name, text in NOTICES}
    header = """# Copyright 2020 Jane Doe
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    rows = [(1, "Copyright 2020 Jane Doe. Released under the MIT License."), (2, "import os\n\n" + header + "\n\nprint(os.name)"),
            (3, "My tool\n\n" + full["GPL-3.0"] + "\nThe end."), (4, full["BSD-2-Clause"].replace("\n", " ")),
            (5, "Intro.\n\n" + full["ISC"] + "\n\n" + full["AGPL-3.0"])]
    got = sorted((r.doc_id, r.unit, r.place, r.license) for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got[:4] == [(1, "line", 0, "MIT"), (2, "paragraph", 1, "GPL-2.0"), (3, "paragraphs", 1, "GPL-3.0"), (4, "line", 0, "BSD-2-Clause")]
    assert [(d, u, n) for d, u, _, n in got[4:]] == [(5, "paragraphs", "ISC"), (5, "paragraphs", "AGPL-3.0")]
