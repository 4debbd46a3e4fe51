"""Language of pages; all pages are made up for the test."""

import random

from shopfloor.llm import language

SOUNDS = {"en": "the and ing of to th er", "de": "der ung ich sch ein ü", "fr": "le que eau ç é aux"}


def text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=3)) for _ in range(words))


def setting(spark):
    rng = random.Random(1)
    docs = [(i, lang, text(rng, lang)) for i, lang in enumerate(["en", "de", "fr"] * 40)] + [(999, None, "x"), (None, "en", None)]
    return rng, language.fit_text_model(spark.createDataFrame(docs, "doc_id bigint, lang string, text string"))


def test_evidence_is_fused(spark):
    rng, (languages, model) = setting(spark)
    rows, truth = [], {}
    for i in range(300):
        lang = ["en", "de", "fr"][i % 3]
        said = lang if i % 10 else "en"  # some pages declare the wrong language
        rows.append((i, f"https://{lang}{i % 2}.example.{lang}/x", f"<html lang={said}-XX><p>{text(rng, lang)}</p></html>", "x", 1))
        truth[i] = lang
    # No text of their own: the host or the declaration decides.
    rows += [(1000, "http://fr1.example.fr/", "<html></html>", "", 0), (1001, None, '<html lang="de">', None, None), (1002, "https://new.example.de", None, None, None)]
    truth |= {1000: "fr", 1001: "de", 1002: "de"}
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, lang string, n int")
    got = language.identify_languages(pages, languages, model).collect()
    assert {r.page_id: r.lang for r in got} == truth
    assert all(1 / 3 <= r.probability <= 1 for r in got)


def test_rare_languages_among_many(spark):
    rng = random.Random(3)
    sounds = {f"x{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(5)] for i in range(230)}
    docs = [(i, lang, " ".join(rng.choices(sounds[lang], k=50))) for i, lang in enumerate([*sounds, *list(sounds)[:210]])]
    languages, model = language.fit_text_model(spark.createDataFrame(docs, "doc_id bigint, lang string, text string"))
    assert languages == sorted(sounds) and model.size <= language.MODEL_SIZE
    rows = [(i, None, f"<p>{text}</p>") for i, _, text in docs[200:230]]
    got = language.identify_languages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), languages, model)
    assert {r.page_id: r.lang for r in got.collect()} == {i: lang for i, lang, _ in docs[200:230]}


def test_text_written_in_character_references(spark):
    rng = random.Random(2)
    sounds = {"ru": "ст но то на ен", "el": "και του της στο ει"}
    docs = [(i, lang, " ".join(rng.choices(sounds[lang].split(), k=60))) for i, lang in enumerate(["ru", "el"] * 30)]
    languages, model = language.fit_text_model(spark.createDataFrame(docs, "doc_id bigint, lang string, text string"))
    rows = [(i, None, f"<p>{''.join(f'&#{ord(c)};' for c in text)}&nbsp;</p>") for i, _, text in docs]
    got = language.identify_languages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), languages, model)
    assert {r.page_id: r.text_lang for r in got.collect()} == {i: lang for i, lang, _ in docs}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    languages, model = language.fit_text_model(spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 2 = 0"))
    others = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 2 = 1 and lang is not null and n_chars > 100")
    pages = others.selectExpr("doc_id as page_id", "cast(null as string) as url", "text as html", "lang as truth")
    found = language.identify_languages(pages, languages, model).join(pages, "page_id")
    assert found.where("lang = truth").count() > 0.97 * found.count() > 0


def test_empty_table(spark):
    _, (languages, model) = setting(spark)
    assert language.identify_languages(spark.createDataFrame([], "page_id bigint, url string, html string"), languages, model).collect() == []


def test_registered_job_with_and_without_languages(spark, data_root, scratch):
    found = language.run_languages(spark, f"{data_root}/odd")
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").select("page_id", "url", "html")
    assert found.count() == pages.count()
    pages.write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    unknown = language.run_languages(spark, scratch)
    assert unknown.dtypes == found.dtypes
    assert unknown.count() == pages.count() and unknown.where("lang is not null").count() == 0
