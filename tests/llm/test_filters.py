"""Tests for URL filtering, decontamination and language identification. All texts are synthetic."""

import random
import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from candlewick.llm import language, queries, queries_sql, staging
from candlewick.llm.corpus import SCHEMAS, read_table
from candlewick.llm.decontamination import measure_contamination
from candlewick.llm.url_filter import RULES_SCHEMA, filter_urls
from tests.llm import brute_force
from tests.llm.samples import (
    index_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast size limit, and with no table under the limit."""
    if request.param == "shuffle":
        monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)


def judge(spark, pages, rules=queries.URL_RULES, redirects=()):
    return filter_urls(
        with_conflicting_columns(spark.createDataFrame(pages, SCHEMAS["pages"])),
        spark.createDataFrame(rules, RULES_SCHEMA),
        spark.createDataFrame(list(redirects), "url string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://Éorg/fr/": ("Éorg", "/fr/", None, "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/", "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("tie.test", "/", "block"),
        ("TIE.test", "/", "allow"),
        (None, "/", "block"),
    ]
    pages = [(None, url, None) for url in expected] * 2
    rows = judge(spark, pages, queries.URL_RULES * 2 + edge_case_rules).collect()
    assert len(rows) == len(pages)
    assert {row.url: row[2:6] for row in rows} == expected


def test_block_rules_propagate_to_aliases_unless_one_is_allowed(spark, either_join):
    def canonical_link(url):
        return f'<link href="{url}" rel=canonical>'

    pages = [
        (1, "http://a.test/", "x" * 500_000 + canonical_link("https://spam.net/x#top")),
        (2, "http://a.test/b/c", "<META http-equiv='refresh' content='0; URL=/'>"),
        (3, "http://a.test/b/d?utm_source=feed", None),
        (4, "http://a.test/b/d", canonical_link("c")),
        (5, "http://hop.test/1", ""),
        (6, "http://mixed.test/", canonical_link("//example.net/en/")),
        (7, "http://other.net/", canonical_link("http://mixed.test/")),
        (8, "http://org/fr/", canonical_link("http://third.net/")),
        (9, "http://clean.test/", f"<!-- {canonical_link('http://spam.net/x')} -->"),
    ]
    redirects = pairwise(["http://hop.test/1", "http://hop.test/2", "http://a.test/"])
    result = judge(spark, pages, redirects=[*redirects, ("http://clean.test/", None)])
    assert index_by_id(result.select("page_id", "rule", "verdict", "alias_rule")) == {
        **dict.fromkeys([1, 2, 3, 4, 5], (None, "block", "net/")),
        6: (None, "allow", "example.net/en/"),
        7: ("net/", "block", None),
        8: ("org/fr/", "allow", None),
        9: (None, "allow", None),
    }


def test_empty_pages_and_rules_return_no_rows(spark):
    assert judge(spark, [], rules=[]).isEmpty()


def test_url_filter_query_matches_sql(spark, corpus_dir, sql):
    result = queries.url_filter_decisions(spark, corpus_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert sorted(result.collect()) == sorted(sql(queries_sql.LONGEST_URL_RULES_SQL))


def test_contamination_matches_brute_force_on_edge_cases(spark, either_join):
    rng = random.Random(0)
    item_text = make_random_text(rng, 20)
    other_words = make_random_text(rng, 13).split()
    first_ngram = " ".join(item_text.split()[:13])
    swapped_words = [*other_words[:5], other_words[6], other_words[5], *other_words[7:]]
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (2, "Né, né!"),
        (3, None),
        (4, "?"),
        (5, "solo"),
    ]
    items += [(6, " ".join(other_words)), (None, "no id"), (7, "la " * 14)]
    texts = {
        1: item_text.upper().replace(" ", "_-"),
        2: f"{first_ngram} {'x ' * 247}",
        3: f"{first_ngram} {'x ' * 248}",
        4: " ".join(item_text.split()[:12]),
        5: "né né né NÉ né solo no id",
        6: " ".join(swapped_words),
        7: f"{other_words[5]} {other_words[6]} " * 40,
        8: f"{make_random_text(rng, 30_000)} {item_text}",
        9: "la " * 30,
        10: "",
        11: None,
    }
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, SCHEMAS["benchmark"])
    )
    result = index_by_id(
        measure_contamination(make_documents_df(spark, texts), benchmark)
    )
    assert {
        doc_id: row[:4] for doc_id, row in result.items()
    } == brute_force.find_contamination(texts, items)
    assert [result[doc_id][3] for doc_id in (2, 3)] == [True, False]
    assert result[6][4] == [6]


@pytest.mark.parametrize("texts", [{}, {1: "some words"}])
def test_empty_benchmark_flags_no_documents(spark, texts):
    result = measure_contamination(
        make_documents_df(spark, texts), spark.createDataFrame([], SCHEMAS["benchmark"])
    )
    assert index_by_id(result) == {doc_id: (2, 0, [], False, []) for doc_id in texts}


def test_benchmark_overlap_query_matches_brute_force(spark, corpus_dir, corpus, sql):
    expected = brute_force.find_contamination(corpus, sql("FROM benchmark"))
    assert any(contaminated for *_, contaminated in expected.values())
    assert index_by_id(
        queries.benchmark_overlap(spark, corpus_dir).drop("n_near_items")
    ) == {
        doc_id: (
            num_words,
            num_matched,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, (num_words, num_matched, item_ids, contaminated) in expected.items()
    }


def test_predicts_languages_of_held_out_documents(spark, corpus_dir, sql):
    labels = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = queries.predicted_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_rejects_unknown_languages_and_texts_without_letters(spark, corpus_dir, sql):
    model = language.fit(
        read_table(spark, corpus_dir, "documents"), sample_per_language=20
    )
    assert all(model.languages.count(lang) > 1 for lang in ("de", "en", "es", "fr"))
    ((german,),) = sql("SELECT arg_max(text, n_chars) FROM documents WHERE lang = 'de'")
    russian = (
        "Это выдуманный текст на языке, которого модель никогда не видела и не знает. "
        * 5
    )
    texts = {1: german * 20, 2: russian, 3: "12 + 34 = ½", 4: "", 5: None}
    rows = language.identify_languages(make_documents_df(spark, texts), model).collect()
    assert len(rows) == len(texts) + 3
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in rows}
    assert predictions[1] == predictions[None] == ("de", False)
    assert predictions[2][0] in model.languages and predictions[2][1]
    assert predictions[3] == predictions[4] == predictions[5] == ("und", True)


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(spark, {1: "words", 2: "42"}).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result = language.identify_languages(
        docs.filter("doc_id > 0 AND text IS NOT NULL"), language.fit(docs)
    )
    assert set(result.collect()) == {(1, "und", 0.0, False), (2, "und", 0.0, True)}
