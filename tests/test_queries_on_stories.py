"""Compare story grouping and keyword discovery queries against brute-force results."""

import re

from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.conditions import disable_partition_coalescing
from threatsift.plans import stories
from threatsift.queries import moderation
from threatsift.queries.archive import Archive


def hops_from(archive, sources: list) -> dict[int, tuple[int, int]]:
    """Return (hops, nearest source ID) per reachable article, breaking ties by lowest ID."""
    groups_by_field = {
        field: group_by(archive.articles, lambda article: getattr(article, field))
        for field in ("title", "text")
    }
    best = {article.article_id: (0, article.article_id) for article in sources}
    frontier = sources
    while frontier:
        candidates = {}
        for article in frontier:
            hops, origin = best[article.article_id]
            for field, groups in groups_by_field.items():
                value = getattr(article, field)
                for neighbor in groups[value] if (value or "").strip(" ") else []:
                    if neighbor.article_id not in best:
                        candidates.setdefault(neighbor.article_id, []).append(
                            (hops + 1, origin, neighbor)
                        )
        best |= {
            key: min(path[:2] for path in paths) for key, paths in candidates.items()
        }
        frontier = [paths[0][2] for paths in candidates.values()]
    return best


def story_rows(archive) -> list[tuple]:
    flagged = {row.article_id for row in archive.articles if row.category != "Unknown"}
    rows = {}
    for article in archive.articles:
        if article.article_id not in rows:
            story = set(hops_from(archive, [article]))
            rows |= {
                key: (key, min(story), len(story), len(story & flagged))
                for key in story
            }
    return list(rows.values())


def spread_rows(archive) -> list[tuple]:
    categories = {row.article_id: row.category for row in archive.articles}
    reachable = hops_from(
        archive, [row for row in archive.articles if row.category != "Unknown"]
    )
    return [
        (key, hops, origin, categories[origin])
        for key, (hops, origin) in reachable.items()
        if hops
    ]


def test_repost_groups(spark, archive):
    assert_same_rows(
        moderation.repost_groups(spark, archive.folder), story_rows(archive)
    )


def test_flag_spread(spark, archive):
    assert_same_rows(
        moderation.flag_spread(spark, archive.folder), spread_rows(archive)
    )


def test_stories_spanning_multiple_tasks_match_brute_force(spark, odd_archive):
    classified_df = Archive(spark, odd_archive.folder).classified_articles()
    with disable_partition_coalescing(spark):
        assert_same_rows(stories.group_stories(classified_df), story_rows(odd_archive))
    assert_same_rows(
        stories.propagate_flags(classified_df, task_edges=20), spread_rows(odd_archive)
    )


def test_keyword_expansion(spark, archive):
    titles = {article.title for article in archive.articles} - {None}
    inverted_index = group_by(
        [
            (word, title)
            for title in titles
            for word in set(re.findall("[a-z]+", title.lower()))
        ],
        lambda pair: pair[0],
    )
    inverted_index = {
        word: {title for _, title in pairs}
        for word, pairs in inverted_index.items()
        if len(pairs) >= 20
    }
    flagged, discovered = set(filter(archive.keyword, titles)), {}
    for iteration in range(1, 6):
        new_keywords = {
            word: (word, iteration, len(word_titles), len(word_titles & flagged))
            for word, word_titles in inverted_index.items()
            if word not in discovered
            and 2 * len(word_titles & flagged) >= len(word_titles)
        }
        discovered |= new_keywords
        flagged = flagged.union(*(inverted_index[word] for word in new_keywords))
    expected = [row for word, row in discovered.items() if word not in archive.rules]
    assert_same_rows(moderation.keyword_expansion(spark, archive.folder), expected)


def test_watchlist_shortlist(spark, archive):
    missed = {
        article.article_id: (article.text or "").lower()
        for article in archive.articles
        if not article.keyword
        and archive.verdicts.get(article.article_id, "Unknown") != "Unknown"
    }
    terms = archive.rows("watch_terms")
    keywords = sorted({term.keyword.lower() for term in terms if term.keyword})
    coverage = {
        word: {key for key, text in missed.items() if word in text} for word in keywords
    }
    covered, expected = set(), []
    for rank in range(1, 11):
        best = max(keywords, key=lambda word: len(coverage[word] - covered))
        if marginal_gain := len(coverage[best] - covered):
            covered |= coverage[best]
            expected.append((rank, best, marginal_gain, len(covered)))
    assert_same_rows(moderation.watchlist_shortlist(spark, archive.folder), expected)
