"""Relevance search, against a plain version.  Texts are made up."""

import math
import re
from collections import Counter

from tidings.operators.search import search, store_postings

DOCS = [(1, "Heat pump, heat!"), (2, "pump"), (3, "PUMP"), (4, ""), (5, None), (6, "été_1 heat and more of it"),
        (None, "heat"), (7, "nothing here")]
TERMS = [(1, " heat PUMP heat"), (2, "Été_1"), (3, "absent"), (4, "!"), (5, None), (2, "Été_1")]


def plain(docs, terms, top):
    words = lambda t: re.findall(r"\w+", (t or "").lower())
    texts = {i: words(t) for i, t in docs if i is not None}
    mean = sum(map(len, texts.values())) / len(texts)
    out = []
    for pos, term in sorted(set(terms), key=lambda t: t[0]):
        scores = Counter()
        for word in set(words(term)):
            n = sum(word in ws for ws in texts.values())
            for i, ws in texts.items():
                if f := ws.count(word):
                    scores[i] += math.log(1 + (len(texts) - n + .5) / (n + .5)) * 2.2 * f / (
                        f + 1.2 * (.25 + .75 * len(ws) / mean))
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:top]
        out += [(pos, term, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


def test_ranks_and_scores(spark, scratch_dir):
    terms = spark.createDataFrame(TERMS, "pos int, term string")
    for name, docs in (("all", DOCS), ("none", [])):
        store_postings(spark.createDataFrame(docs, "id bigint, tweet string"), f"{scratch_dir}/{name}")
        for top in (2, 20):
            got = sorted(map(tuple, search(terms, f"{scratch_dir}/{name}", top).collect()))
            assert got == (plain(docs, TERMS, top) if docs else [])
