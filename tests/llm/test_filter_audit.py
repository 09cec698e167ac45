"""The filter audit against a plain count over all orders. All texts and labels are made up."""

import random
import re
from itertools import permutations

from plantwatch.llm import filter_audit


def place(doc_id):
    return doc_id is not None, doc_id or 0


def brute(docs, labels):
    fails = []
    for i, t, _ in docs:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails.append({n for n, f in (("A", len(w) < 100), ("B", 100 * len(set(w)) < 80 * len(w)), ("C", 100 * len(re.findall("[A-Z]", t)) > 10 * len(t)),
                                     ("D", re.search(r"[#$%&*|]", t)), ("E", any(place(j) < place(i) and (u or "") == t for j, u, _ in docs))) if f})
    good, toxic = ({i for i, *m in labels if i is not None and m[k] == 1} for k in (0, 1))
    out = {}
    for part in {p or "" for *_, p in docs}:
        rows = [(i, f) for (i, _, p), f in zip(docs, fails) if (p or "") == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                before = set(order[:step])
                removed = [i for i, f in rows if name in f and not f & before]
                out[part, "".join(order), step + 1] = [sum(not f & {*before, name} for _, f in rows), len(removed), sum(name in f and bool(f & before) for _, f in rows),
                                                       sum(f == {name} for _, f in rows), sum(i in good for i in removed), sum(i in toxic for i in removed)]
    shapley = {}
    for (part, order, step), v in out.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + v[1]
    return {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def test_audit_matches_a_plain_count(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["Data", "of", "the", "x" * rng.randint(1, 9), "ABC", "é", str(rng.random())])
    texts = [rng.choice([" ", "\t\n", "\xa0 "]).join(word() for _ in range(n)) + rng.choice(["", "", "$"]) for n in (0, 1, 99, 100, 101, 150, 150, 150, 400)] + [None, "", "AB CD"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, "", "fr"])) for i in range(150)]
    docs += [docs[3], docs[3], (7, "same id", "en"), (None, texts[4], "en"), (None, "no id", None), (500, " ".join(map(str, range(200))), "clean")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(100)] + [(3, 1, 1), (None, 1, 1)]
    got = filter_audit.audit(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, good int"),
                             spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 5 * 600
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == brute(docs, [*labels])


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
