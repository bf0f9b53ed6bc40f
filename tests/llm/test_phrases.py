"""Phrase mining against a brute-force count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from stockwave.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, percent, most):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            of_piece = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(of_piece)
            for i in range(len(of_piece)):
                counts[lang or "und"].update(tuple(of_piece[i : i + k]) for k in range(1, 5) if i + k <= len(of_piece))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            covered = any(
                100 * b >= percent * a
                for longer, b in candidates.items()
                if len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
            )
            if not covered:
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return result


def test_collocations_equal_brute_force(spark):
    random = np.random.default_rng(0)
    vocabulary = ["New", "york", "city", "of", "the", "Été", "été", "a b", "x-y", "Zoo"]
    rows = []
    for _ in range(300):
        words = random.choice(vocabulary, random.integers(1, 12), p=np.arange(1, 11) / 55)
        gaps = random.choice([" ", " ", " ", "\t  ", ", ", "\n", ".", "\r\n"], len(words))
        rows.append(("".join(w + g for w, g in zip(words, gaps)), [None, "und", "en", "en", "de"][random.integers(0, 5)]))
    rows += [(None, "en"), ("", "fr"), (" , ", "fr"), ("new york city of", "en")] + [("the very same line", "en")] * 9
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(3)
    for most in (2000, 5):
        got = [tuple(r) for r in phrases.collocations(spark, table, least=4, covered_percent=80, most=most).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_force(rows, 4, 80, most)


def test_scores_are_exact_beyond_64_bits(spark):
    score = spark.sql("SELECT 4000000000000000L AS a, 4000000000000001L AS l, 4000000000000002L AS r").select(phrases.cut_score())
    assert score.first()[0] == 2_000_000 * 4_000_000_000_000_000 // 8_000_000_000_000_003


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(spark, docs).collect() == []
    assert phrases.collocations(spark, docs.union(spark.range(2).select(F.lit(None), F.lit(None)))).collect() == []
