"""Complete licence texts and common notices."""

import json
from importlib.resources import files

from psephos.llm import licences


def found(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licences.scan(table, licences.known_licences(spark)).where("line is null").collect()
    return sorted((r["doc_id"], r["licence"]) for r in rows)


def test_complete_texts_and_notices_of_common_licences_are_known(spark):
    own = json.loads(files("psephos.llm").joinpath("licences.json").read_text("utf-8"))
    names = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = ["\n\n".join([*own[n]["headings"][:1], own[n]["texts"][0]]) for n in names]
    notices = ["This project is licensed under the MIT License.", "SPDX-License-Identifier: GPL-3.0"]
    assert found(spark, texts + notices) == list(enumerate([*names, "MIT", "GPL-3.0"]))


def test_headings_and_owners_without_a_year_make_no_difference(spark):
    own = json.loads(files("psephos.llm").joinpath("licences.json").read_text("utf-8"))
    mit, isc, bsd, apache = (own[n]["texts"][0] for n in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0"))
    # made-up owners
    texts = [f"MIT License\n\nCopyright (c) 2020 Jane Doe\n\n{mit}", f"ISC License\n\nCopyright (c) Jane Doe\n\n{isc}",
             f"Copyright Jane Doe\nAll rights reserved.\n\n{bsd}", f"© Jane Doe\n{mit}", apache,
             # the same words in lines that begin with "copyright"
             mit.replace("above copyright notice", "above\ncopyright notice").replace("OR COPYRIGHT", "OR\nCOPYRIGHT"),
             mit.replace("copyright notice", "notice")]
    assert found(spark, texts) == list(enumerate(["MIT", "ISC", "BSD-3-Clause", "MIT", "Apache-2.0", "MIT"]))
