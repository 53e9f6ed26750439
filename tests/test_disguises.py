"""Screening reader posts. All headlines and their disguises are made up for the tests."""

import random

from tests.compare import assert_same_rows
from threatsift.operators.classify import Rules
from threatsift.plans.posts import compute_evasion_rates, classify_posts
from threatsift.queries import matches

RULES = Rules.from_entries(
    [
        *[
            ("arson", "Fire"),
            ("émeute", "Riot"),
            ("militia", "Riot"),
            ("open-flame", "Fire"),
        ],
        *[
            ("oaf", "Rude"),
            ("buffoon", "Rude"),
            ("100% refund", "Fraud"),
            ("bogus ", "Fraud"),
        ],
        *[(".exe lure", "Fraud"), ("***", "Rude")],
    ]
)


def screen_titles(spark, titles, rules=RULES):
    rows = [(post_id, post_id % 2, title) for post_id, title in enumerate(titles)]
    posts_df = spark.createDataFrame(rows, "post_id long, batch_no int, title string")
    return classify_posts(posts_df, rules)


def test_detects_each_obfuscation_type(spark):
    spellings = {
        "arson": [
            "4R$0N!",
            "ＡＲＳＯＮ",
            "𝐚𝐫𝐬𝐨𝐧",
            "(@ⓡ$ⓞⓝ)",
            "аrѕοn",
            "a.r.s.o.n",
            "ar sons",
        ],
        "émeute": ["Emeute", "ém€utte", "éme ute!", "é​m­eu̶te"],
        "militia": ["m1l1t1a", "mi1it!a", "anti-miliiitias", "M\tI\tL\tI\tT\tI\tA"],
        "open-flame": ["openflame", "open flame", "o_p_e_n - f_1_a_m_e"],
        "100% refund": ["100% r3fund"],
        "bogus ": ["b0gus offer"],
        ".exe lure": [".exelure"],
    }
    expected = [(t, k, [k], True) for k, titles in spellings.items() for t in titles]
    result_df = screen_titles(spark, [title for title, *_ in expected])
    assert_same_rows(
        result_df.select("title", "keyword", "disguised_keywords", "evaded"), expected
    )


def test_benign_phrases_are_classified_as_unknown(spark):
    cross_word_phrases = ["Car song", "to a friend", "a dear son", "ar song"]
    near_misses = ["bufon", "100 refund", "so b0gus", "exe lure", "mllltla"]
    edge_cases = [None, "", " ", "a" * 200_000 + " rsonist", "a. " * 50_000 + "rsonist"]
    titles = cross_word_phrases + near_misses + edge_cases
    result_df = screen_titles(spark, titles).select(
        "keyword", "category", "disguised_keywords", "evaded"
    )
    assert_same_rows(result_df, [(None, "Unknown", [], False)] * len(titles))


def test_first_rule_takes_precedence_regardless_of_obfuscation(spark):
    result_df = screen_titles(
        spark, ["an oaf and 4rson", "arson and an 0af", "arson, 4rson", "you ***"]
    )
    assert_same_rows(
        result_df.select(
            "post_id", "plain_category", "category", "disguised_keywords", "evaded"
        ),
        [
            (0, "Rude", "Fire", ["arson"], False),
            (1, "Fire", "Fire", ["oaf"], False),
            (2, "Fire", "Fire", [], False),
            (3, "Rude", "Rude", [], False),
        ],
    )


def test_detects_combined_obfuscations(spark):
    rng = random.Random(0)
    homoglyphs = {
        "a": "4@аä",
        "i": "1!іí",
        "l": "1|",
        "o": "0оô",
        "s": "5$ѕš",
        "t": "7+",
        "n": "ñ",
    }

    def obfuscate_char(char):
        styled_chars = [chr(ord(base) + ord(char) - ord("a")) for base in "aAａⓐ𝐚"]
        variant = rng.choice([*styled_chars, *homoglyphs.get(char, "")])
        return variant * rng.choice([1, 1, 2]) + rng.choice(["", "", "‍", "̈"])

    keywords = rng.choices(["arson", "militia", "oaf", "buffoon"], k=400)
    titles = [
        f"The {rng.choice(['', *' .-_*']).join(map(obfuscate_char, k))} report"
        for k in keywords
    ]
    assert_same_rows(
        screen_titles(spark, titles).select("post_id", "keyword"),
        list(enumerate(keywords)),
    )


def test_evasion_is_counted_per_delivery_and_category(spark):
    titles = ["arson", "0af", "4rson", "calm", "arson, 0af", None, "a r s o n"]
    expected = [(0, "Fire", 4, 3, 2, 50.0), (1, "Rude", 1, 1, 1, 100.0)]
    assert_same_rows(compute_evasion_rates(screen_titles(spark, titles)), expected)


def test_empty_rules_or_posts_yield_no_matches(spark):
    assert_same_rows(
        screen_titles(spark, ["4rson"], Rules()).select("category"), [("Unknown",)]
    )
    assert compute_evasion_rates(screen_titles(spark, [], Rules())).isEmpty()


def test_screens_each_post_once_and_keeps_plain_category_unless_obfuscated(
    spark, archive
):
    posts = matches.post_screening(spark, archive.folder).collect()
    source_df = spark.read.parquet(f"{archive.folder}/reader_posts.parquet")
    assert len({post.post_id for post in posts}) == len(posts) == source_df.count()
    assert all(
        post.category == post.plain_category or post.disguised_keywords
        for post in posts
    )
    rates = matches.evasion_rates(spark, archive.folder).collect()
    assert (
        sum(row.evaded_count for row in rates) == sum(post.evaded for post in posts) > 0
    )
