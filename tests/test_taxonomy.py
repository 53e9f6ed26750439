"""Loading taxonomy files. The broken ones are made up for the tests."""

import pytest

from tests.compare import assert_same_rows
from tests.made_up import OLDER_TAXONOMY, taxonomy_json
from threatsift.operators.classify import Rules
from threatsift.plans import taxonomy
from threatsift.sources.deliveries import read_taxonomies
from threatsift.sources.tables import Table
from threatsift.sources.taxonomy import parse_taxonomies

VALID_TAXONOMY_JSON = taxonomy_json(OLDER_TAXONOMY)


def files(spark, *contents: str):
    return spark.createDataFrame(enumerate(contents), "version_no long, content string")


def test_invalid_taxonomy_files_are_rejected(spark):
    expected_errors = {
        VALID_TAXONOMY_JSON: None,
        VALID_TAXONOMY_JSON[:-1] + ', "note": [1]}\n': None,
        VALID_TAXONOMY_JSON[:-1]: "malformed",
        VALID_TAXONOMY_JSON + " and more": "malformed",
        VALID_TAXONOMY_JSON + ', "note": "x"': "malformed",
        VALID_TAXONOMY_JSON + ', "complete": true} garbage': "malformed",
        VALID_TAXONOMY_JSON + ', "x"] garbage': "malformed",
        VALID_TAXONOMY_JSON.replace('"', "'"): "malformed",
        f"[{VALID_TAXONOMY_JSON}]": "malformed",
        "": "malformed",
        "{}": "malformed",
        taxonomy_json({"category": "Fire", "keywords": ["arson"]}): "malformed",
        taxonomy_json([{"category": "Fire", "keywords": "arson"}]): "malformed",
        taxonomy_json([{"category": "Fire", "keywords": ["arson", 5]}]): "malformed",
        taxonomy_json([]): "no_keywords",
        taxonomy_json([{"keywords": ["arson"]}, {"category": "Fire"}]): "no_keywords",
    }
    parsed_df = parse_taxonomies(files(spark, *expected_errors))
    assert_same_rows(
        parsed_df.select("version_no", "problem"), enumerate(expected_errors.values())
    )


def test_duplicate_keyword_keeps_first_position_and_last_category(spark):
    entries = [
        {"category": "Fire", "keywords": ["Blaze", "arson"]},
        {"category": "Rude", "keywords": ["oaf", "BLAZE"]},
    ]
    rules = taxonomy.collect_rules(
        taxonomy.get_current_taxonomy(
            files(spark, VALID_TAXONOMY_JSON, taxonomy_json(entries))
        )
    )
    assert rules == Rules(["blaze", "arson", "oaf"], ["Rude", "Fire", "Rude"])


def test_rejected_file_is_reported_and_leaves_table_unchanged(spark):
    categories = Table.scratch(spark, "categories")
    assert taxonomy.load_taxonomy(files(spark, "{"), categories) == {0: "malformed"}
    assert categories.read().isEmpty()
    assert taxonomy.load_taxonomy(files(spark, VALID_TAXONOMY_JSON), categories) == {}
    assert taxonomy.load_taxonomy(files(spark, taxonomy_json([])), categories) == {
        0: "no_keywords"
    }
    assert taxonomy.collect_rules(categories.read()).keywords == [
        "oaf",
        "storm",
        "arson",
        "blaze",
    ]


def test_empty_file_is_reported_and_multiple_unversioned_files_raise(spark, tmp_path):
    def load() -> dict[int, str]:
        return taxonomy.load_taxonomy(read_taxonomies(spark, str(tmp_path)), categories)

    categories = Table.scratch(spark, "categories")
    (tmp_path / "keywords.json").write_text(VALID_TAXONOMY_JSON)
    (tmp_path / "2~keywords.json").touch()
    assert load() == {2: "malformed"}
    (tmp_path / "newer.json").write_text(VALID_TAXONOMY_JSON)
    with pytest.raises(ValueError, match="different numbers"):
        load()
