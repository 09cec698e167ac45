"""Language, quality, license, contamination and duplicate jobs against plain-Python versions. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantwatch.llm import contamination, duplicates, language_model, languages, licenses, quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [(None, None), (None, "no id"), (900, None), (901, ""), (902, " \n "), (903, "..."), (904, "É x"), (904, "É x"), (905, "long " * 30_000)]


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(rng, n, vocabulary):
    return " ".join(rng.choices(vocabulary, k=n))


ENGLISH = "the of and that with house river morning walked quickly under bright sky people".split()
GERMAN = "der die und nicht mit haus fluss morgen ging schnell unter hell himmel leute".split()


def test_contamination_matches_a_search_word_by_word(spark, texts):
    rng = random.Random(1)
    items = [(i, prose(rng, n, [f"w{k}" for k in range(9)])) for i, n in enumerate([1, 2, 3, 5, 13, 14, 40, 40])]
    items += [(20, items[6][1]), (None, "w1 w2 w3 w4 w5"), (21, ""), (22, None)]
    docs = ODD + [(i, prose(rng, 30, ["W0", *(f"w{k}" for k in range(1, 60))]) + " " + (items[i % 8][1] if i % 3 else "")) for i in range(40)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in contamination.find_hits(texts(docs), bench).collect()}
    wanted = set()
    for doc_id, text in docs:
        own, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            w = words_of(item)
            for window in [w[i:i + 13] for i in range(max(len(w) - 12, 1))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item_id)} - {"None"}
        wanted.add((doc_id, len(own), len(hit), tuple(sorted(found))))
    assert got == wanted
    assert contamination.find_hits(texts([]), bench).count() == 0
    assert contamination.drop_contaminated(texts(docs), bench.limit(0)).count() == len(docs)


def test_hits_are_grouped_without_the_words_of_their_texts(spark, texts, capsys):
    bench = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    contamination.find_hits(texts([(1, "x a b c")]), bench).explain("formatted")
    grouped = re.findall(r"ObjectHashAggregate.*?\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out, re.S)
    assert grouped and not any(re.search(r"\bw#", columns) for columns in grouped)


def test_spans_are_cut_out(spark):
    row = spark.sql("select 'a b c d e' text, array(named_struct('first', 1, 'last', 3)) spans")
    assert row.select(contamination.cut_out(F.col("text"), F.col("spans"))).first()[0] == "a d e"


def test_licenses(texts):
    docs = ODD + [(1, "See the MIT License, or the Apache license. mit license"), (2, "x\nLicensed under CC BY-NC 4.0.\ny"),
                  (3, "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met")]
    got = {r.doc_id: r for r in licenses.find_licenses(texts(docs)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].score) == (3, 2, 8, "apache,mit", 1.0)
    assert (got[2].labels, got[2].base_labels, got[2].first_word) == ("cc-by-nc", "", None)
    assert got[3].labels == "bsd" and 0.8 <= got[3].score < 1
    assert got[905].n_words == 30_000 and got[900].n_words == 0


def test_all_notices_of_a_block_are_named():
    index, notice = licenses.NoticeIndex.build(licenses.NOTICES, {}), {}
    for label, text in licenses.NOTICES:
        notice[label] = text
        assert index.labels(text)[0] == {label}
    assert index.labels(notice["bsd"] + ". " + notice["isc"])[0] == {"bsd", "isc"}
    mpl = notice["mpl"].replace("Form", "File")
    assert index.labels(f"{mpl}. Licensed under CC BY 4.0")[0] == {"mpl", "cc-by"}
    assert index.labels("Text: Licensed under CC BY 4.0. Pictures: Licensed under CC BY-SA 4.0")[0] == {"cc-by", "cc-by-sa"}


def test_prefix_index_misses_no_notice():
    rng, vocabulary = random.Random(2), [f"w{i}" for i in range(30)]
    notices = [(str(i), prose(rng, rng.randint(1, 12), vocabulary)) for i in range(40)]
    index = licenses.NoticeIndex.build(notices, {w: rng.randint(0, 9) for w in vocabulary})
    for _ in range(300):
        block = prose(rng, rng.randint(0, 25), vocabulary)
        own = set(block.split())
        share = {k: len(own & set(n.split())) / len(set(n.split())) for k, (_, n) in enumerate(notices)}
        assert index.match(block) == {k: s for k, s in share.items() if s >= 0.8}


def test_languages_of_held_out_texts(spark, texts, monkeypatch):
    rng = random.Random(3)
    rows = [(i, prose(rng, 12, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(200)]
    model = languages.fit_languages(spark.createDataFrame(rows[:150] + [(7, None, "en"), (8, "x", None)], "doc_id long, text string, lang string"))
    told = model.predict([t for _, t, _ in rows[150:]])
    assert (told.lang_pred == [lang for *_, lang in rows[150:]]).mean() > 0.95 and told.score.between(0, 1).all()
    got = texts(ODD).select("text", languages.predict_language(model, F.col("text")).alias("p")).collect()
    assert {r.text for r in got if r.p.lang_pred == "und"} == {None, "", " \n ", "..."}
    long = languages.LanguageModel(["de", "en"], model.code, model.weights, model.scale)
    held = [t for _, t, _ in rows[150:]]
    monkeypatch.setattr(languages, "AT_ONCE", 37)
    assert long.predict(held).lang_pred.tolist() == told.lang_pred.tolist() and np.allclose(long.predict(held).score, told.score, atol=1e-4)
    nothing = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert set(nothing.predict(["text"]).lang_pred) == {"und"}


@pytest.mark.parametrize("n", [2, 3, 5, 6, 40])
def test_codewords_differ(n):
    code = languages.codewords(n)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= max(1, code.shape[1] // 5)


def test_resampling_keeps_good_text(spark, texts):
    rng = random.Random(4)
    docs = [(i, prose(rng, 60, ENGLISH if i % 4 else ["$$$", "###", "&&&", "THE!!"])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 3)] + [(3, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    sampler, got = quality.draw_sample(texts(docs + ODD), labels)
    kept = {r.doc_id for r in got.where("selected").collect()}
    assert {i for i, _ in docs if i % 4} <= kept and not {i for i, _ in docs if i % 4 == 0} & kept and not {900, 901, 902} & kept
    assert {r.doc_id for r in sampler.judge(texts(docs + ODD)).where("drawn.selected").collect()} == kept
    assert quality.draw_sample(texts(docs), labels, share=0.25)[1].where("selected").count() == 100
    assert quality.draw_sample(texts(docs), labels.limit(0))[1].where("selected").count() == 400
    assert quality.draw_sample(texts([]), labels)[1].count() == 0
    clashing = texts(docs + ODD).withColumns({c: F.lit(c) for c in ("_id", "drawn", "document", "half", "good", "s")})
    left = quality.keep_sample(clashing, labels)
    assert left.columns == clashing.columns and {(r.doc_id, r.drawn) for r in left.collect()} == {(i, "drawn") for i in kept}


def test_resampling_drops_toxic_text_in_good_prose(spark, texts):
    rng = random.Random(8)
    # Made-up insults, one or two in otherwise good prose.
    docs = [(i, prose(rng, 60, ENGLISH) + (" " + rng.choice(["zounderkite", "gobermouch"]) if i % 5 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    sampler, got = quality.draw_sample(texts(docs), labels)
    assert {r.doc_id for r in got.where("selected").collect()} == {i for i, _ in docs if i % 5}
    assert sampler.judge(texts(docs)).where("drawn.selected").count() == 320


def test_duplicates_match_all_pairs(texts):
    rng, vocabulary, docs = random.Random(5), [f"w{i}" for i in range(4000)], list(ODD)
    for group in range(30):
        base = rng.choices(vocabulary, k=rng.randint(4, 150))
        for copy in range(rng.choice([1, 2, 5])):
            own = list(base)
            for _ in range(copy * len(own) // 60):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            docs.append((group * 10 + copy, " ".join(own)))
    shingles = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for i, t in docs if i is not None and (w := words_of(t))}
    root = {i: i for i in shingles}

    def top(i):
        return i if root[i] == i else top(root[i])
    for a in shingles:
        for b in shingles:
            if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert {(r.doc_id, r.class_id) for r in duplicates.classes(texts(docs)).collect()} == {(i, top(i)) for i in shingles}
    left = duplicates.drop_duplicates(texts(docs))
    assert left.columns == ["doc_id", "text", "score", "n_words"] and left.where("doc_id is null").count() == 2
    assert duplicates.classes(texts([])).count() == 0


def test_duplicates_among_many_texts_around_one_passage(texts):
    rng, docs = random.Random(7), []
    passage = " ".join(f"p{i}" for i in range(170))
    for i in range(0, 240, 2):
        own = [f"w{rng.randrange(10 ** 9)}" for _ in range(50)]
        docs += [(i, " ".join([passage, *own[:30]])), (i + 1, " ".join([passage, *own[:10], *own[30:]]))]
    assert {(r.doc_id, r.class_id) for r in duplicates.classes(texts(docs)).collect()} == {(i, i - i % 2) for i, _ in docs}


def test_rarest_shingles_come_from_few_rows_of_counters(spark, texts, monkeypatch):
    rows, frame = [], type(spark.range(1))
    run = frame.mapInPandas
    monkeypatch.setattr(frame, "mapInPandas", lambda df, f, schema, *more: rows.append(run(df, f, schema, *more)) or rows[-1])
    common = " ".join(f"c{i}" for i in range(40))
    docs = texts([(i, f"{common} " + " ".join(f"w{i}x{k}" for k in range(30))) for i in range(60)]).repartition(6)
    found = duplicates.rarest_shingles(docs).collect()
    assert rows[0].count() <= 6 * duplicates.COUNTER_PARTS
    shared = set(duplicates.labelled_shingles(duplicates.word_hashes([common])[0]).view(np.int64).tolist())
    assert len(found) == 60 and all(len(r.shingles) == 14 and not shared & set(r.shingles) for r in found)


def test_word_counts_and_attention_scores(texts):
    rng = random.Random(6)
    docs = [(i, prose(rng, 40, GERMAN if i % 2 else ENGLISH) + f" Rare{i % 50}") for i in range(120)] + [(900, None), (901, ""), (902, " \n ")]
    rows = language_model.score_texts(texts(docs).withColumn("held_out", F.col("doc_id") % 3 == 0)).collect()
    own = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for i, t in docs}
    counts = Counter(w for i, ws in own.items() if i % 3 for w in ws)
    whole = sum(counts.values()) + len(counts) + 1
    for r in rows:
        assert r.n_tokens == len(own[r.doc_id]) and r.n_known == sum(counts[w] > 0 for w in own[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in own[r.doc_id]))
    assert len(rows) == len(docs) and {r.train_tokens for r in rows} == {sum(counts.values())}
    shuffled = language_model.score_texts(texts([(i, "".join(rng.sample(t, len(t))) if i and i % 3 == 0 and t else t) for i, t in docs]).withColumn("held_out", F.col("doc_id") % 3 == 0))
    plain = {r.doc_id: r.score for r in rows}
    assert all(r.score < plain[r.doc_id] < 0 for r in shuffled.collect() if 0 < r.doc_id < 900 and r.doc_id % 3 == 0)


def test_attention_learns_from_whole_texts_in_all_shards(texts, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TEXTS", 4)
    docs = [(i, "the house " * 1200 + "night " * 500) for i in range(1, 12)] + [(20, "night " * 50), (21, "cloud " * 50), (22, None)]
    rows = language_model.score_texts(texts(docs).withColumn("held_out", F.col("doc_id") >= 20)).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(score) == len(docs) and score[20] > score[21] + 50
