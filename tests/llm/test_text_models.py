"""Language identification, quality rules and license notices on made-up texts."""

import random

from txlens.llm.languages import identify_languages, learn_languages
from txlens.llm.licenses import NOTICES, known_notices, longest_increasing, scan_licenses
from txlens.llm.quality import fit_rules, score_quality

WORDS = {"en": "the cat and dog with house under this water from".split(),
         "de": "der die und nicht haus unter wasser mit schön auch".split(),
         "fr": "le la et chien avec maison sous cette eau très".split()}


def sentences(languages, count, seed):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang], k=15)), lang)
            for i, lang in enumerate(languages * count)]


def test_languages_of_unseen_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = learn_languages(spark.createDataFrame(sentences(["en", "de", "fr"], 30, 1), schema))
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 34 !", None)]
    new = spark.createDataFrame(sentences(["en", "de", "fr"], 20, 2) + odd, schema)
    truth = {r.doc_id: r.lang for r in new.collect() if r.doc_id < 900}
    out = {r.doc_id: r for r in identify_languages(new, model).collect()}
    assert sum(out[i].lang_pred == lang for i, lang in truth.items()) >= 0.95 * len(truth)
    assert all(out[i].lang_pred == "und" for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in out.values())
    assert learn_languages(new.limit(0)) is None


def test_quality_rules_tell_held_out_texts_apart(spark):
    draw = random.Random(5)
    good = [" ".join(draw.choices(WORDS["en"], k=40)) + "." for _ in range(80)]
    bad = ["".join(draw.choices("$#!0123 ", k=150)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160)], "doc_id long, quality int")
    rules = fit_rules(docs, labels.filter("doc_id % 4 <> 2"))
    score = {r.doc_id: r.score for r in score_quality(docs, rules).collect()}
    assert len(score) == 162 and all(0 <= s <= 1 for s in score.values())
    assert min(score[i] for i in range(2, 80, 4)) > max(score[i] for i in range(82, 160, 4))
    assert fit_rules(docs, labels.filter("quality = 1")) is None


def test_notices_are_found_where_they_stand(spark):
    assert longest_increasing([5, 1, 2, 9, 3]) == [1, 2, 4]
    name, notice = next(iter(NOTICES.items()))
    texts = [(1, "Some code first. " + notice + " And code after."), (2, "nothing of the kind"), (3, None), (4, "")]
    out = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in out] == [(1, name)]
    assert out[0].coverage == 1.0 and out[0].first_char == 17


def test_full_texts_headers_and_likenesses_of_licenses(spark):
    texts = {name: text for name, text in known_notices()}  # the last of each is its longest
    cases = [
        ("Copyright (c) A. Author\n\n" + texts["MIT"].replace("AUTHORS OR", "WRITERS OR"), ["MIT"]),
        (texts["ISC"] + "\nmore text\n" + texts["GPL-2.0-only"], ["ISC", "GPL-2.0-only"]),
        (texts["CC0-1.0"], ["CC0-1.0"]),
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
         "General Public License as published by the Free Software Foundation; either version 2 of the License, "
         "or (at your option) any later version.", ["GPL-2.0-or-later"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0-only"]),
        ("Released under the BSD License", ["LicenseRef-BSD"]),
        ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
        ("Licensed under CC BY 2.5", []),
    ]
    cases = [(text.replace("{", "").replace("}", ""), found) for text, found in cases]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)],
                                               "doc_id long, text string")).orderBy("doc_id", "first_char").collect()
    assert [[r.license for r in rows if r.doc_id == i] for i in range(len(cases))] == [found for _, found in cases]
