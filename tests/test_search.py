"""Tests for text analysis and search indexes against pure-Python reference implementations."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lakeweir.catalog import grams, terms
from lakeweir.catalog.assets import get_latest_assets
from lakeweir.functions.stemming import stem
from lakeweir.functions.text import with_normalized_text
from lakeweir.plans.catalog import search
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.scratch import create_literal_df
from tests.support import snowball
from tests.support.frames import (
    add_dataset_file,
    assert_rows,
    at,
    create_dataset_df,
    collect_as_dicts,
    load,
    get_physical_plan,
)

EDGE_CASE_TEXTS = [
    'Café CAFÉ café d\'été "quoted" İstanbul ΟΔΟΣ straße',
    "stg-dev s_3 prod_cac BigQuery customers __init__ -- a-b --x",
    "주문 내역 " + unicodedata.normalize("NFD", "고객 정산서") + " 𠀀𠀁𠀂 ٣٤٥ ½½½",
    "big  query on the Data-Platform: customer acquisition cost, big queryless",
    "a - b -c '-d' (e,f)/g:h\ti",
    "",
    None,
]
# Duplicate the catalog's vocabulary so that expected results are independent of the implementation's word lists.
STOP_WORDS = "urn and are but for into not such that the their then there these they this was will with".split()
SYNONYMS = {
    **{
        "stg": ["staging"],
        "staging": ["stg"],
        "dev": ["development"],
        "development": ["dev"],
    },
    **{
        "prod": ["production"],
        "production": ["prod"],
        "glue": ["athena"],
        "athena": ["glue"],
    },
    **{
        "s3": ["s_3"],
        "s_3": ["s3"],
        "cac": ["customer", "acquisition", "cost"],
        "bigquery": ["big", "query"],
    },
}
PHRASE_SYNONYMS = {"customer acquisition cost": ["cac"], "big query": ["bigquery"]}
PHRASE_SYNONYMS |= {
    "data platform": ["dataplatform"],
    "dataplatform": ["data", "platform"],
}
STEM_EXCLUSIONS = {
    word: word
    for word in ("customer", "staging", "production", "hive", "bigquery", "query")
}
PLAIN_ANALYZER = terms.TermAnalyzer(SYNONYMS, {"customers": "customer"}, STOP_WORDS)
STEMMING_ANALYZER = terms.TermAnalyzer(
    SYNONYMS | PHRASE_SYNONYMS,
    PLAIN_ANALYZER.overrides | STEM_EXCLUSIONS,
    STOP_WORDS,
    stemming=True,
)
EDGE_CASE_TEXTS += [" ".join(STOP_WORDS), *SYNONYMS, *PHRASE_SYNONYMS, *STEM_EXCLUSIONS]


def folded(text):
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", text) if not 0x300 <= ord(c) <= 0x36F
    )
    return (
        unicodedata.normalize("NFC", unaccented)
        .lower()
        .replace("'", "")
        .replace('"', "")
    )


def tokenize(text, extra_chars=""):
    def is_token_char(character):
        return character.isalpha() or character.isdecimal() or character in extra_chars

    return [
        "".join(chars) for is_word, chars in groupby(text, is_token_char) if is_word
    ]


def analyse(text, analyzer):
    text = folded(text or "")
    words = {*tokenize(text, "_-"), *tokenize(text)}
    if analyzer.word_parts:
        words |= {
            "".join(part)
            for word in tokenize(text)
            for _, part in groupby(word, str.isalpha)
        }
        joined = text.replace("_", "").replace("-", "")
        words |= {
            "".join(part) for is_word, part in groupby(joined, str.isalpha) if is_word
        }
    phrases = [" ".join(tokenize(chunk)) for chunk in tokenize(text, "_- \t\r\n")]
    synonym_keys = {
        key
        for key in analyzer.synonyms
        if key in words or any(f" {key} " in f" {p} " for p in phrases)
    }
    words = words.union(*[analyzer.synonyms[key] for key in synonym_keys]) - set(
        analyzer.stop_words
    )
    result = {
        analyzer.overrides.get(word)
        or (snowball.stem(word) if analyzer.stemming else word)
        for word in words
    }
    return {term for term in result if len(term) >= analyzer.min_length}


def newest(data_dir):
    rows = sorted(
        load(data_dir, "asset_crawls"),
        key=lambda row: (row["crawled_at"], row["recipe"]),
    )
    names = [
        ".".join(
            part
            for part in (row["database_name"], row["table_name"])
            if part is not None
        )
        for row in rows
    ]
    return {
        row["urn"]: row | {"name": name} for row, name in zip(rows, names, strict=True)
    }.values()


@pytest.fixture(params=["sample", "awkward"])
def crawls_dir(request, data_dir, tmp_path):
    if request.param == "sample":
        return data_dir
    rows = [
        {
            "urn": f"u{n}",
            "recipe": "r",
            "crawled_at": at(0),
            "table_name": text or "t",
            "description": text,
        }
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    add_dataset_file(tmp_path, "asset_crawls", rows * 2)
    return str(tmp_path)


def test_ascii_normalization_avoids_python_udf(spark):
    texts_df = create_literal_df(spark, [("Plain TEXT",), (None,)], "text string")
    assert "Python" not in get_physical_plan(
        with_normalized_text(texts_df, "folded", "text")
    )
    assert_rows(
        with_normalized_text(texts_df, "folded", "text").select("folded"),
        [["plain text"], [None]],
    )


def test_term_index(spark, crawls_dir):
    postings = [
        (term, row["urn"])
        for row in newest(crawls_dir)
        for term in analyse(row["description"], PLAIN_ANALYZER)
    ]
    doc_freqs = Counter(term for term, _ in postings)
    assert_rows(
        search.term_index(spark, crawls_dir),
        [(term, urn, doc_freqs[term]) for term, urn in postings],
    )


def stemmed_postings(crawls_dir):
    postings = [
        (term, row["urn"], field)
        for row in newest(crawls_dir)
        for field in ("name", "urn", "description")
        for term in analyse(row[field], STEMMING_ANALYZER)
    ]
    return postings, Counter(term for term, _ in {posting[:2] for posting in postings})


def test_term_search_ranks_by_match_count_then_document_frequency(spark, data_dir):
    postings, doc_freqs = stemmed_postings(data_dir)
    expected = []
    for query in search.TERM_QUERIES:
        query_terms, matches_by_urn = analyse(query, STEMMING_ANALYZER), defaultdict(
            set
        )
        for term, urn, _ in postings:
            matches_by_urn[urn] |= query_terms & {term}
        ranked = sorted(
            (-len(matches), sum(map(doc_freqs.get, matches)), urn)
            for urn, matches in matches_by_urn.items()
            if matches
        )
        expected += [
            (query, rank, urn, -neg_count)
            for rank, (neg_count, _, urn) in enumerate(ranked[:10], 1)
        ]
    assert_rows(search.term_search(spark, data_dir), expected)


def test_name_part_index(spark, crawls_dir):
    expected = [
        (term, row["urn"])
        for row in newest(crawls_dir)
        for term in analyse(row["table_name"], terms.NAME_PARTS)
    ]
    assert_rows(search.name_part_index(spark, crawls_dir), expected)


def test_stemmed_term_index(spark, crawls_dir):
    postings, doc_freqs = stemmed_postings(crawls_dir)
    assert_rows(
        search.term_index_stemmed(spark, crawls_dir),
        [(*posting, doc_freqs[posting[0]]) for posting in postings],
    )


def build_name_shingles(name):
    tokens, whitespace = [""], " \t\n\r\f\v"
    for previous, character in zip(" " + name, name, strict=False):
        if character in "(),./:_" + whitespace or (
            character == "-" and previous not in whitespace
        ):
            tokens.append("")
        else:
            tokens[-1] += character
    words = [word for word in map(folded, tokens) if word]
    return [
        (" ".join(words[n : n + size]), size)
        for size in (2, 3, 4)
        for n in range(len(words) - size + 1)
    ]


def test_shingle_index(spark, crawls_dir):
    rows = newest(crawls_dir)
    expected = Counter(
        (shingle, row["urn"], size)
        for row in rows
        for shingle, size in build_name_shingles(row["name"])
    )
    assert_rows(
        search.shingle_index(spark, crawls_dir),
        [(*key, count) for key, count in expected.items()],
    )


def test_catalog_search_matches_full_scan(spark, data_dir):
    def extract_ngrams(*texts):
        words = [word for text in texts for word in tokenize(text or "")]
        return {
            word[n : n + size]
            for word in words
            for size in (2, 3)
            for n in range(len(word) - size + 1)
        }

    hits_by_query = defaultdict(list)
    for row in newest(data_dir):
        description_ngrams, field_ngrams = extract_ngrams(
            row["description"]
        ), extract_ngrams(*row["field_descriptions"] or ())
        for query in search.CATALOG_QUERIES:
            phrase_length = max(
                (
                    size
                    for _, size in {*build_name_shingles(query)}
                    & {*build_name_shingles(row["name"])}
                ),
                default=0,
            )
            match_counts = [
                len(extract_ngrams(query) & ngrams)
                for ngrams in (
                    description_ngrams | field_ngrams,
                    description_ngrams,
                    field_ngrams,
                )
            ]
            if phrase_length or match_counts[0]:
                hits_by_query[query].append((row["urn"], phrase_length, *match_counts))
    expected = [
        (query, rank, *hit, len(hits))
        for query, hits in hits_by_query.items()
        for rank, hit in enumerate(
            sorted(hits, key=lambda hit: (-hit[1], -hit[2], hit[0]))[:10], 1
        )
    ]
    assert_rows(search.catalog_search(spark, data_dir), expected)


def test_name_typeahead_matches_full_scan(spark, data_dir):
    expected = []
    for query in search.TYPEAHEAD_QUERIES:
        query_tokens, hits = tokenize(folded(query), "_-"), []
        for row in newest(data_dir):
            name_tokens = tokenize(
                folded(row["name"].replace("'", " ").replace('"', " ")), "_-"
            )
            matches = {
                (query_pos, name_pos)
                for query_pos, query_token in enumerate(query_tokens)
                for name_pos, name_token in enumerate(name_tokens)
                if name_token == query_token
                or (
                    query_pos == len(query_tokens) - 1
                    and name_token.startswith(query_token)
                )
            }
            if query_tokens and len({query_pos for query_pos, _ in matches}) == len(
                query_tokens
            ):
                phrase_length = max(
                    k
                    for n, p in matches
                    for k in (1, 2, 3, 4)
                    if all((n + i, p + i) in matches for i in range(k))
                )
                hits.append((-phrase_length, len(row["name"]), row["urn"], row["name"]))
        expected += [
            (query, rank, urn, name, -neg_length)
            for rank, (neg_length, _, urn, name) in enumerate(sorted(hits)[:10], 1)
        ]
    assert_rows(search.name_typeahead(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("analyzer", "text", "expected"),
    [
        (PLAIN_ANALYZER, "The stg Customers' S3", "stg staging customer s_3"),
        (
            PLAIN_ANALYZER,
            "athena cac in dev",
            "athena glue cac customer acquisition cost dev development",
        ),
        (
            PLAIN_ANALYZER,
            "production_bigquery orders",
            "production_bigquery production prod bigquery big query orders",
        ),
        (
            STEMMING_ANALYZER,
            "Shipping staging orders to big query",
            "ship staging stg order big query bigquery",
        ),
        (
            terms.NAME_PARTS,
            "Order_Items2",
            "order_items2 order items2 items 2 orderitems",
        ),
    ],
)
def test_synonyms_expand_once_and_overrides_take_precedence_over_stemming(
    spark, analyzer, text, expected
):
    postings_df = terms.build_term_postings(
        create_literal_df(spark, [("u", text)], "urn string, text string"),
        ["urn"],
        "text",
        analyzer,
    )
    assert_rows(postings_df, [(term, "u") for term in expected.split()])


def test_stemmer_matches_published_samples(spark):
    pairs = """consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
        consolation:consol consolatory:consolatori consolingly:consol conspicuously:conspicu conspiracy:conspiraci
        conspirators:conspir constable:constabl constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel
        knightly:knight knitting:knit knives:knive generously:generous ties:tie cries:cri gas:gas gaps:gap
        kiwis:kiwi hoping:hope hopping:hop luxuriated:luxuri agreed:agre feed:feed say:say dying:die news:news"""
    expected = [pair.split(":") for pair in pairs.split()]
    words_df = create_literal_df(spark, expected, "word string, stem string")
    assert_rows(words_df.withColumn("stem", stem("word")), expected)


def test_stemmer_matches_reference_implementation(spark):
    rng = random.Random(7)
    prefixes = [
        "".join(rng.choices("aeiouyybcdlnrstwx", k=rng.randrange(7)))
        for _ in range(30_000)
    ]
    prefixes += ["gener", "commun", "arsen", "inn", "proc", "succ"] * 200 + [
        "ab" * 100_000
    ] * 3
    words = {
        prefix + "".join(rng.choices(snowball.SUFFIXES, k=rng.randrange(3)))
        for prefix in prefixes
    }
    stemmed_df = create_literal_df(
        spark, [[word] for word in words], "word string"
    ).withColumn("stem", stem("word"))
    assert_rows(stemmed_df, [(word, snowball.stem(word)) for word in words])


def test_ngrams_overlap_preserve_case_and_count_code_points(spark):
    documents_df = create_literal_df(
        spark,
        enumerate([*EDGE_CASE_TEXTS, "aaa b", "x" * 20_000]),
        "id int, text string",
    )
    expected = Counter(
        (word[start : start + size], doc_id)
        for doc_id, text in documents_df.collect()
        for word in tokenize(text or "")
        for size in (2, 3)
        for start in range(len(word) - size + 1)
    )
    assert_rows(
        grams.build_gram_postings(documents_df, ["id"], "text"),
        [(*key, count) for key, count in expected.items()],
    )


def test_reindexing_retains_previous_index_version(spark, lake):
    index = lake.table("catalog.grams")
    asset = {"urn": "u", "recipe": "r", "crawled_at": at(0)}
    grams.rebuild_index(
        index, create_dataset_df(spark, "asset_crawls", [asset | {"description": "ab"}])
    )
    grams.rebuild_index(
        index,
        create_dataset_df(
            spark,
            "asset_crawls",
            [asset | {"field_descriptions": ["cd", None, "cd", "e"]}],
        ),
    )
    assert_rows(index.read(), [("cd", "u", "field_descriptions", 2)])
    assert_rows(index.read(version=1), [("ab", "u", "description", 1)])


def test_index_search_matches_direct_text_search(spark, data_dir):
    assets_df = get_latest_assets(
        read_dataset(spark, data_dir, "asset_crawls"), "description"
    )
    hits_df = grams.search(
        grams.build_gram_postings(assets_df, ["urn"], "description"),
        search.NGRAM_QUERIES,
        search.MAX_HITS,
    )
    assert_rows(hits_df, collect_as_dicts(search.ngram_search(spark, data_dir)))


def test_search_limits_hits_before_ranking(spark):
    postings_df = spark.range(50).select(
        F.lit("ab").alias("gram"), F.format_string("u%02d", "id").alias("urn")
    )
    hits_df = grams.search(postings_df, ["abc", "abc", "x"], 2)
    assert_rows(hits_df, [("abc", 1, "u00", 1, 3), ("abc", 2, "u01", 1, 3)])
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(hits_df).splitlines()
    )
