"""Spelling variants against a comparison of all pairs of words."""

import random

from histograph.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b for w, b in best.items() if b and counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def variants(spark, counts):
    words = [(w, "x") for w, n in counts.items() for _ in range(n)]
    found = spelling.group_variants(spark.createDataFrame(words, "word string, form string"))
    return {r.word: tuple(r)[1:] for r in found.collect()}


def test_equals_all_pairs(spark):
    rng, counts = random.Random(1), {}
    for _ in range(400):  # few letters, long runs and both neighbouring lengths
        word = "".join(rng.choices("aabé", k=rng.randint(7, 9)))
        counts[word] = rng.choice([2, 3, 30, 300])
    assert variants(spark, counts) == plain_variants(counts)


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000}
    found = variants(spark, counts)
    assert {found[w][1] for w in counts} == {"abcdefghij"}
    assert found == plain_variants(counts)


def test_rare_short_null_and_no_words(spark):
    words = spark.createDataFrame([("seldomly",), ("short",), ("short",), (None,), (None,)], "word string")
    assert spelling.group_variants(words).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÜBERALLES, abcDEFGH_x 1abcdefg2 abcdef", 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, word int")
    assert sorted(r.word for r in spelling.long_words(docs).collect()) == ["abcdefg", "abcdefgh", "Überalles"]
