"""Spelling variants against a comparison of all words, on made-up words."""

import random
from collections import Counter

from cabmart.llm import spelling_variants as spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(words, times=10):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n[w], len(near[w]), n.get(form.get(w), 0)) for w in n)


def test_variants_equal_a_comparison_of_all_words(spark):
    rnd = random.Random(11)
    words = []
    for _ in range(60):
        word = "".join(rnd.choices("abcé\U00010400", k=rnd.randint(6, 12)))
        words += [word] * rnd.choice([2, 30, 400])
        for _ in range(8):
            i, c = rnd.randrange(len(word)), rnd.choice("abcé\U00010400")
            word = rnd.choice([word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:], word + c])
            words += [word] * rnd.choice([1, 2, 3, 25])
    # Repeated letters, a word of many letters and a chain of three forms.
    words += ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 40 + ["x" * 5000] * 2 + ["x" * 2499 + "y" + "x" * 2500] * 20
    words += ["station"] * 2000 + ["statiom"] * 150 + ["ztatiom"] * 12 + [None, "", "once-only"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in spelling.spelling_variants(table).collect())
    expected = variants_by_hand(words)
    assert got == expected
    assert ("ztatiom", "statiom", "station", 12, 1, 150) in got


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Naïveté, STATION42 stations×x short ÉCOLIERS"), (2, None), (3, "")], "doc_id long, text string")
    got = [r["word"] for r in spelling.word_runs(docs).collect()]
    assert got == ["naïveté", "station", "stations×x", "Écoliers"]
    assert spelling.spelling_variants(spelling.word_runs(docs.limit(0))).collect() == []
