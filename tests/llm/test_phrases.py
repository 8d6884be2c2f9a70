"""Phrase mining against plain counts in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from battlelake.llm import phrases


def mined_plainly(docs: list, least: int, longest: int, percent: int, top: int) -> list:
    totals, counts, rows = Counter(), defaultdict(Counter), []
    for _, text, lang in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    for lang, found in counts.items():
        likely = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inner = {p[low:high] for p, a in likely.items() for low in range(len(p)) for high in range(low + 1, len(p) + 1)
                 if high - low < len(p) and 100 * a >= percent * found[p[low:high]]}
        scored = []
        for phrase, a in likely.items():
            if phrase not in inner:
                score, cut = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        rows += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("least, percent, top", [(3, 100, 2000), (4, 60, 7), (2, 100, 50)])
def test_finds_what_plain_counts_find(spark, monkeypatch, least, percent, top):
    monkeypatch.setattr(phrases, "WORDS_PER_BLOCK", 100)
    pick = random.Random(least)
    words = ["New", "york", "city", "Ä", "ä", "the", "z", "the", "\U0001f600", "￮"]
    docs = [(i, "".join(pick.choice(words) + pick.choice([" ", " ", "\t ", "  ", ". ", "\n"]) for _ in range(pick.randrange(80))), pick.choice(["en", "de", None])) for i in range(90)]
    docs += [(90, None, "en"), (91, "", "fr"), (92, "...", "fr"), (93, "a b c d e f " * 20, "es"), (94, "x " * 5_000, "und")] + docs[:5]
    table = spark.createDataFrame(docs, "n int, text string, lang string").repartition(4)
    out = phrases.mine_phrases(table, least, 5, percent, top)
    assert out.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(row) for row in out.collect()) == mined_plainly(docs, least, 5, percent, top)


def test_no_documents_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    numbers = [(10**13 + 7, 10**14 + 9, 10**11 + 3, 10**13 + 1), (3, 10, 7, 9), (10**15, 10**15, 10**15, 10**15)]
    out = spark.createDataFrame(numbers, "a bigint, n bigint, l bigint, r bigint").select(phrases.lift(*map(F.col, "anlr"))).collect()
    assert [row[0] for row in out] == [1000 * a * n // (left * right) for a, n, left, right in numbers]
