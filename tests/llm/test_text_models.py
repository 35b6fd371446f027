"""Toxicity, language and quality are judged on texts that were not learned from."""

from __future__ import annotations

import random
from itertools import islice, product

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm.languages import fit_languages, language
from ledgerline.llm.site_quality import site_quality
from ledgerline.llm.toxicity import fit_toxicity, toxicity

# Made-up words stand for two languages and for insults.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "eit", "pf", "ar"]}
INSULTS = ["grobian", "trottel", "halunke"]


def _documents(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(30, 200))]
        toxic, good = int(rng.random() < 0.2), int(rng.random() < 0.7)
        if toxic:
            for _ in range(len(words) // 20 + 1):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        text = " ".join(words) if good else " | ".join(words).upper() + " ###"
        rows.append((seed * 10_000 + i, text, lang, f"host{i % 7}", toxic, good))
    return rows


SHAPE = "doc_id long, text string, lang string, source string, toxic int, quality int"
ODD = [(1, None, "aa", None, None, None), (2, "", None, "host1", None, None), (3, "123 !?", "bb", "host1", None, None)]


def test_toxicity_on_unseen_texts(spark):
    train, test = spark.createDataFrame(_documents(900, 1), SHAPE), spark.createDataFrame(_documents(300, 2) + ODD, SHAPE)
    model = fit_toxicity(train, train)
    rows = test.select("doc_id", "toxic", toxicity(F.col("text"), model, spark).alias("score")).collect()
    right = [(r.score >= 0.3) == bool(r.toxic) for r in rows if r.toxic is not None]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    nothing = fit_toxicity(train.limit(0), train.limit(0))
    assert test.select(toxicity(F.col("text"), nothing, spark).alias("score")).where("score > 0.3").isEmpty()


def test_rare_and_inflected_insults_in_two_languages(spark):
    # Made-up insults: 40 of them, each in about one toxic text in 13 and with changing endings.
    rng, rows = random.Random(7), []
    stems = {lang: ["".join(rng.choices("bdfgjkmnz", k=3)) + rng.choice("aeiou") + rng.choice("xqwy") for _ in range(20)] for lang in SYLLABLES}
    for i, text, lang, *_ in _documents(4000, 8):
        words, toxic = text.lower().split(" "), int(rng.random() < 0.15)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(stems[lang]) + rng.choice(SYLLABLES[lang]) * rng.randint(0, 2))
        rows.append((i, " ".join(words), lang, None, toxic, None))
    train, test = spark.createDataFrame(rows[:3000], SHAPE), spark.createDataFrame(rows[3000:], SHAPE)
    scores = test.select("lang", "toxic", toxicity(F.col("text"), fit_toxicity(train, train), spark).alias("score")).collect()
    for lang in SYLLABLES:
        for toxic in (0, 1):
            right = [(r.score >= 0.3) == bool(toxic) for r in scores if (r.lang, r.toxic) == (lang, toxic)]
            assert sum(right) / len(right) > 0.97


def test_every_telling_word_counts(spark):
    # 20,000 made-up insults without stems, each in 12 toxic texts of 300.
    insults = ["".join(letters) for letters in islice(product("bdfgjkmnpqrtvwxz", repeat=4), 20_000)]
    texts = [[] for _ in range(300)]
    for i, word in enumerate(insults):
        for k in range(12):
            texts[(7 * i + 25 * k) % 300].append(word)
    rows = [(i, " ".join(words), 1) for i, words in enumerate(texts)] + [(1000 + i, "kalo mitu", 0) for i in range(1500)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert (fit_toxicity(train, train).evidence(pa.array(insults))[:, 0] > 0).all()


def test_a_very_long_text_scores_like_its_parts(spark):
    # Made-up words and insults, repeated far beyond a block of text.
    train = spark.createDataFrame(_documents(900, 1), SHAPE)
    model = fit_toxicity(train, train)
    harmless, toxic = "kalomi tulo remi " * 100_000, "kalomi tulo remi " * 100_000 + "grobian trottel halunke " * 3_000
    table = spark.createDataFrame([(harmless,), (toxic,)], "text string")
    low, high = [r.score for r in table.select(toxicity(F.col("text"), model, spark).alias("score")).collect()]
    assert low < 0.3 < high


def test_language_of_unseen_texts(spark):
    train, test = spark.createDataFrame(_documents(600, 3), SHAPE), spark.createDataFrame(_documents(300, 4) + ODD, SHAPE)
    found = language(F.col("text"), fit_languages(train), spark)
    rows = test.select("doc_id", "lang", found.alias("found")).collect()
    assert all(r.found.lang == r.lang and not r.found.rejected for r in rows if r.doc_id > 3)
    assert all(r.found.lang == "und" and r.found.rejected and r.found.score == 0 for r in rows if r.doc_id <= 3)
    unknown = test.select(language(F.col("text"), fit_languages(train.limit(0)), spark)["lang"].alias("lang"))
    assert unknown.distinct().collect()[0].lang == "und"


def test_quality_of_unseen_texts_and_sparse_sites(spark):
    train, test = spark.createDataFrame(_documents(600, 5), SHAPE), _documents(300, 6)
    both = train.unionByName(spark.createDataFrame(test + ODD, SHAPE))
    rows = {r.doc_id: r for r in site_quality(both, train, F.col("source"), F.col("lang")).collect()}
    right = [rows[r[0]].kept == bool(r[5]) for r in test]
    assert sum(right) / len(right) > 0.95 and len(rows) == 903
    assert all(0 <= r.score <= 1 and 0 <= r.site_level <= 1 for r in rows.values())
