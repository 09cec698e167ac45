"""The Merkle manifest against a plain hash tree, over group sizes on both sides of a block. All rows are made up."""

from hashlib import sha256

from pyspark.sql import functions as F

from plantwatch.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of hashes and each one's siblings."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += nodes[i ^ 1:(i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def test_manifest_matches_a_plain_tree(spark):
    sizes = {"en": 1, "de": 2, None: 3, "": 5, "é": 1023, "z": 1024, "a": 1025, "b": 2050}
    rows = [(i * 10 + k, None if i % 7 == 0 else "web", lang, None if i % 5 == 0 else i, [None, "", "Ü text", "x"][i % 4], 1)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[0], rows[0], (None, None, "de", None, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, leaf int").repartition(5)
    got = manifest.manifest(table, keep={"was": F.col("n_chars")}).select(
        "*", manifest.path_digest(F.col("path")).alias("proof"), manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == len(rows)
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        ordered = sorted((r[0] is not None, r[0] or 0, row_hash(r[:5])) for r in rows if r[2] == lang)
        trees[lang] = (ordered, *climb([leaf for *_, leaf in ordered]))
    root, tops = climb([trees[lang][1] for lang in langs])
    wanted = sorted((leaf, trees[lang][1], root, h(*path, *top), root) for lang, top in zip(langs, tops)
                    for (*_, leaf), path in zip(trees[lang][0], trees[lang][2]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.folded) for r in got) == wanted


def test_changed_rows_miss_the_root(spark):
    table = spark.createDataFrame([(i, "web", "en", i, "text") for i in range(9)], "doc_id long, source string, lang string, n_chars long, text string")
    other = manifest.leaf([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text")])
    found = manifest.manifest(table, keep={"other": other}).select("root", manifest.folded(F.col("other"), F.col("path")).alias("folded"))
    assert found.where("folded = root").count() == 0 and found.count() == 9


def test_no_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")).count() == 0
