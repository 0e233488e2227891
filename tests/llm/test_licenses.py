"""Patience alignment and license notices on small rows."""

from stratus.llm.licenses import TEMPLATES, align, license_notices


def test_alignment_keeps_order_and_words():
    a, b = "x a b c a d e".split(), "a b q c d a e".split()
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs) and len(pairs) >= 4
    assert align([], b) == [] and align(a, a) == [(i, i) for i in range(len(a))]


def found(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.found for r in df.select("id", license_notices(df.text).alias("found")).orderBy("id").collect()]


def test_every_template_is_found_as_its_own_license(spark):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    results = found(spark, [f"İ before. {text}\nAfter it." for _, text in cases])
    for (name, text), result in zip(cases, results):
        assert [r.license for r in result] == [name], text
        assert result[0].coverage == 1 and result[0].start == 10


def test_references_in_prose(spark):
    texts = ["Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
             "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.",
             "A license of the MIT students, version 2.0", None, "", " \n"]
    names = [[r.license for r in result] for result in found(spark, texts)]
    assert names == [["MIT"], ["GPL-3.0"], ["CC-BY-NC-4.0"], ["Apache-2.0"], [], [], [], []]


def test_changed_and_repeated_notices(spark):
    words = TEMPLATES["MIT"][0].split()
    changed = " ".join("other" if i % 12 == 5 else word for i, word in enumerate(words))
    half = " ".join(words[:len(words) // 2])
    text = "word " * 30_000 + f"{changed}\n{changed}"
    (first, second), none = found(spark, [text, half])
    assert first.license == second.license == "MIT" and 0.8 <= first.coverage < 1
    assert first.start == 150_000 and first.end < second.start and text[second.end:] == "."
    assert none == []


def test_notices_with_missing_and_changed_openings(spark):
    words = TEMPLATES["MIT"][0].split()
    cut, changed = " ".join(words[3:]), " ".join(["You", "may", "now", *words[3:]])
    bsd = " ".join(TEMPLATES["BSD-3-Clause"][0].split()[12:])
    texts = [cut, f"This is the software of the authors. {cut}", f"Terms: {changed}", f"{cut}\n\n{changed}", bsd]
    results = found(spark, texts)
    assert [[r.license for r in result] for result in results] == [["MIT"]] * 3 + [["MIT"] * 2, ["BSD-3-Clause"]]
    for text, result in zip(texts[:3], results):
        assert result[0].coverage == 84 / 87 and text[result[0].start:].startswith("granted, free")
