"""Spelling variants against a comparison of all words with each other; the words are made up."""

import random
import re
from collections import Counter

from lotline.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n int"


def distance_is_one(a: str, b: str) -> bool:
    if a == b:
        return False
    edits = {b[:k] + b[k + 1 :] for k in range(len(b))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return a in edits if len(a) < len(b) else b in {a[:k] + a[k + 1 :] for k in range(len(a))}


def expected(texts: list) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(x.translate(lower) for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found = {}
    for word, n in counts.items():
        near = sorted((x for x in counts if distance_is_one(word, x)), key=lambda x: (-counts[x], x))
        form = near[0] if near and counts[near[0]] >= 10 * n else None
        found[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row[1] = root
    return {w: tuple(x) for w, x in found.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    pick = random.Random(3)
    parts = ["an", "er", "stra", "ße", "Éo", "ion", "th", "ÿx", "×", "e"]
    words = ["".join(pick.choice(parts) for _ in range(pick.randrange(3, 7))) for _ in range(120)]
    words += [w[:k] + pick.choice("aeñZ") + w[k + pick.randrange(2) :] for w in words for k in (0, len(w) // 2, len(w) - 1)]
    # variants of variants, each ten times rarer, ties, and a word far longer than a text line
    words += ["keeping"] * 400 + ["keepinq"] * 40 + ["keepinqs"] * 4 + ["keepimgs"] * 4 + ["x" * 700, "x" * 701] * 2 + ["a" * 40 + "b" * 40, "a" * 40 + "c" + "b" * 40] * 2
    words = [w for w in words for _ in range(pick.choice([1, 2, 2, 3, 40]) if len(w) < 100 else 1)]
    pick.shuffle(words)
    texts = [None, "", "  ", "1234 漢字", *(pick.choice([" ", "-", "漢", "\n7"]).join(words[k :: 50]) for k in range(50))]
    texts += texts[-3:]
    rows = [(k if k % 9 else None, t, "x", 1) for k, t in enumerate(texts)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    wanted = expected(texts)
    assert len(rows) == len(wanted) and {r.word: tuple(r)[1:] for r in rows} == wanted
    assert sum(x[0] is not None for x in wanted.values()) > 5


def test_runs_end_where_texts_end(spark):
    rows = [(k, t, None, None) for k, t in enumerate(["morning", "morning", "light", "lights é", "éclairs", "éclairs"])]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert {(r.word, r.n, r.root) for r in found} == {("morning", 2, "morning"), ("éclairs", 2, "éclairs")}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, "short words", None, None)], SCHEMA)).count() == 0
