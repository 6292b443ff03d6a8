from random import Random

from feedlens.llm.license_notices import NOTICES
from feedlens.llm.license_scan import find_licenses

MIT = NOTICES["MIT"][1]


def test_notices_whole_reworded_and_cut(spark, documents):
    filler = "nothing of this kind is said in these words " * 30
    reworded = MIT.replace("software and associated", "program and related").upper()
    texts = [f"{filler}{MIT} {filler}", reworded, MIT[:150], "Licensed under CC BY-NC 4.0.", filler, "", None, filler * 300 + MIT]
    found = find_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [["MIT"], ["MIT"], [], ["CC-BY-NC-4.0"], [], [], [], ["MIT"]]
    first = found[0].licenses[0]
    assert (texts[0][first.first_byte : first.end_byte], first.containment) == (MIT, 1.0)
    assert 0.8 <= found[1].licenses[0].containment < 1
    assert find_licenses(documents([])).count() == 0


def test_related_licences_are_told_apart(spark, documents):
    header = (
        "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    )
    bsd2, bsd3 = NOTICES["BSD-2-Clause"][0], NOTICES["BSD-3-Clause"][0]
    texts = {
        header.format("program", ";", "General", ";", "2"): "GPL-2.0",
        header.format("program", ":", "General", ",", "3"): "GPL-3.0",
        header.format("program", ":", "Affero General", ",", "3"): "AGPL-3.0",
        header.format("library", ";", "Lesser General", ";", "2.1"): "LGPL-2.1",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        bsd2: "BSD-2-Clause",
        bsd3: "BSD-3-Clause",
        bsd3.replace("copyright holder", "author"): "BSD-3-Clause",
    }
    found = find_licenses(documents(list(texts))).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [[name] for name in texts.values()]


def test_usual_short_wordings(spark, documents):
    texts = {
        "This project is licensed under the MIT License": ["MIT"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "# SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "Available under the ISC license.": ["ISC"],
        "Shared under CC BY-NC-SA 3.0, see below": ["CC-BY-NC-SA-3.0"],
        "(c) Some Body. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "They met under the bridge. All rights were reserved.": [],
    }
    found = find_licenses(documents(list(texts))).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == list(texts.values())


def _contains(text, template):
    """Whether 0.8 of the template's runs of five words lie within twice its length, by trying every place."""

    def runs(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    own, there = set(runs(template.split())), runs(text.split())
    return any(len(own & set(there[i : i + 2 * len(own)])) >= 0.8 * len(own) for i in range(len(there)))


def test_windows_lose_no_notice(spark, documents):
    """Invented notices of 5 to 300 words, with some words replaced and others put in, against a plain comparison."""
    random = Random(5)
    notices = {f"n{size}": [" ".join(f"w{size}x{k}" for k in range(size))] for size in (5, 6, 7, 9, 12, 20, 33, 64, 100, 300)}
    texts = []
    for (template,) in notices.values():
        for part in (0, 0.01, 0.02, 0.04, 0.08) * 6:
            words = [random.choice([w + "y", w + " and"]) if random.random() < part else w for w in template.split()]
            around = [f"filler{random.randrange(1000)}" for _ in range(random.randrange(400))]
            cut = random.randrange(len(around) + 1)
            texts.append(" ".join(around[:cut] + words + around[cut:]))
    found = find_licenses(documents(texts), notices=notices).orderBy("doc_id").collect()
    want = [[name for name, (template,) in notices.items() if _contains(text, template)] for text in texts]
    assert [[x.license for x in r.licenses] for r in found] == want
    assert 100 < sum(map(len, want)) < len(texts)
