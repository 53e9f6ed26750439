"""End-to-end tests of the four-stage workflow via the Python API and CLI, on synthetic files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import GLYPHS, OLDER_TAXONOMY, page, taxonomy_json
from threatsift import cli
from threatsift.operators.extract import engine_extractor
from threatsift.plans.workflow import STAGES, Warehouse, Workflow

ITEMS = [
    ("Text", "Arson at sea", "Fire"),
    ("Text", "Calm", "Unknown"),
    ("Images", "memo.png", "Rude"),
    ("Images", "empty.png", "Unknown"),
]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    contents = {
        "taxonomy/keywords.json": taxonomy_json(OLDER_TAXONOMY).encode(),
        "news/feed.csv": (
            b'title,text,subject,date\nArson at sea,"a\nb",,\nCalm,,,\nCalm,,,\nshort\n'
        ),
        "images/memo.png": page("AN OAF"),
        "images/box/empty.png": b"",
    }
    for name, content in contents.items():
        path = tmp_path / "input" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    glyphs = pa.table({"symbol": list(GLYPHS), "bitmap": list(GLYPHS.values())})
    pq.write_to_dataset(glyphs, tmp_path / "input/typeface")
    return f"{tmp_path}/input", f"{tmp_path}/output"


@pytest.fixture
def command_line(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "local_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_stages_run_individually_and_rerun_is_idempotent(spark, folders):
    for stage in STAGES:
        Workflow(spark, *folders).run(stages=[stage])
    workflow = Workflow(spark, *folders)
    warehouse = workflow.warehouse
    assert_same_rows(warehouse.items(), ITEMS)
    assert_same_rows(warehouse.unreadable_images.read(), [("empty.png", "empty_file")])
    quarantined_df = warehouse.text_quarantine.read().select(
        "filename", "reason", "record"
    )
    assert_same_rows(quarantined_df, [("feed.csv", "field_count", "short")])
    (log_file,) = Path(folders[1]).glob("logs/*.log")
    assert "'Text'\t'Fire'\t1\t1\t'100.0%'" in log_file.read_text()

    tables = [
        warehouse.categories,
        warehouse.text,
        warehouse.text_quarantine,
        warehouse.images,
    ]
    tables += warehouse.reports.values()
    rows_before = [collect_rows(table.read()) for table in tables]
    workflow.run()
    for table, rows in zip(tables, rows_before):
        assert_same_rows(table.read(), rows)


def test_incremental_run_loads_only_new_and_changed_files(spark, folders):
    workflow = Workflow(spark, *folders)
    workflow.run(stages=["ingest"])
    Path(folders[0], "images/memo.png").write_bytes(b"scanned again")
    Path(folders[0], "news/late.csv").write_text(
        "title,text,subject,date\nCalm,,,\nStorm,,,\nbad"
    )
    workflow.run(stages=["ingest"])

    warehouse = workflow.warehouse
    assert_same_rows(
        warehouse.text.read().select("title"),
        [("Arson at sea",), ("Calm",), ("Storm",)],
    )
    assert_same_rows(
        warehouse.text_quarantine.read().select("record"), [("short",), ("bad",)]
    )
    assert_same_rows(
        warehouse.images.read().select("imagebytes"), [(b"scanned again",), (b"",)]
    )
    assert warehouse.images.snapshot().rows_written == 3


def test_late_arriving_batch_does_not_overwrite_newer_scans(spark, folders):
    def write_and_ingest(files: dict[str, bytes]) -> None:
        for name, content in files.items():
            path = Path(folders[0], "images", name)
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(content)
        workflow.ingest_images()

    workflow = Workflow(spark, *folders)
    write_and_ingest(
        {"batch=5/7~a": b"newer", "batch=5/8~b": b"newer", "batch=5/9~c": b"older"}
    )
    write_and_ingest(
        {"batch=4/9~a": b"older", "batch=5/2~b": b"older", "batch=6/1~c": b"newer"}
    )
    result = workflow.warehouse.images.read().filter("length(filename) = 1")
    assert_same_rows(
        result.select("filename", "imagebytes"), [(name, b"newer") for name in "abc"]
    )


def test_images_are_transcribed_once_per_extractor_but_always_reclassified(
    spark, folders
):
    def run_workflow(extractor_name: str, extracted_text: str) -> Warehouse:
        workflow = Workflow(
            spark, *folders, lambda content: lit(extracted_text), extractor_name
        )
        workflow.run(stages=["taxonomy", "ingest", "enrich"])
        return workflow.warehouse

    run_workflow("first engine", "calm")
    Path(folders[0], "images/memo.png").write_bytes(b"scanned again")
    updated_taxonomy = taxonomy_json([{"category": "Weather", "keywords": ["calm"]}])
    Path(folders[0], "taxonomy/2~keywords.json").write_text(updated_taxonomy)
    warehouse = run_workflow("first engine", "oaf")
    texts_df = warehouse.image_text.read().select("filename", "text")
    assert_same_rows(texts_df, [("memo.png", "oaf"), ("empty.png", "calm")])
    results_df = warehouse.image_results.read()
    assert_same_rows(results_df, [("memo.png", "Unknown"), ("empty.png", "Weather")])

    Workflow(spark, *folders, lambda content: lit("fog"), "second engine").run(
        stages=["enrich"]
    )
    assert_same_rows(warehouse.image_text.read().select("text"), [("fog",), ("fog",)])


def test_failed_stage_aborts_run_and_restart_resumes_it(spark, folders):
    failing = Workflow(spark, *folders, engine_extractor(lambda: lambda file: 1 / 0))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        failing.run("nightly")
    assert not failing.warehouse.image_results.exists()
    assert not failing.warehouse.reports["ratio"].exists()

    restarted = Workflow(spark, *folders)
    assert restarted.run("nightly") == ["enrich_images", "report"]
    assert restarted.run("nightly") == []
    assert_same_rows(restarted.warehouse.items(), ITEMS)


def test_any_header_flag_loads_nonstandard_csv_and_logs_counts(
    spark, command_line, folders
):
    Path(folders[0], "news/other.csv").write_text(
        "views,title,,title\n7,Storm,x,y\n7,Storm,x,y\n"
    )
    command_line("run", *folders, "--stage", "ingest", "--any-header")
    warehouse = Warehouse(spark, folders[1])
    expected = [("Arson at sea", {}), ("Calm", {}), ("Storm", {"views": "7"})]
    assert_same_rows(warehouse.text.read().select("title", "other_fields"), expected)
    expected_log = [
        (1, "text", "ok", 6, 1, 2, 3, None),
        (1, "images", "ok", 2, 0, 0, 2, None),
    ]
    assert_same_rows(
        warehouse.run_log.read().drop("started_at", "ended_at"), expected_log
    )


def test_unknown_stage_raises(spark, folders):
    with pytest.raises(ValueError, match="unknown stages"):
        Workflow(spark, *folders).run(stages=["injest"])


def test_cli_runs_stages_and_sql(command_line, folders):
    command_line("run", *folders, "--stage", "ingest")
    sql_output = command_line("sql", folders[1], "SELECT min(title) FROM text")
    assert "Arson at sea" in sql_output
    description = command_line("describe", folders[1])
    assert (
        "text: 2 rows, version 1\n  key: row_hash\n  partitioned by: date_hash\n"
        in description
    )


def test_cli_gather_copies_scans_without_overwriting(command_line, folders, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "memo.png").write_bytes(b"here first")
    command_line("gather", f"{folders[0]}/images", str(landing))
    landing_files = {file.name: file.read_bytes() for file in landing.iterdir()}
    assert landing_files == {"memo.png": b"here first", "empty.png": b""}


def test_cli_lists_and_runs_queries(spark, command_line, odd_archive, tmp_path):
    assert len(command_line("list").splitlines()) == len(cli.all_queries())
    command_line(
        "query", "taxonomy_rules", odd_archive.folder, "--output", f"{tmp_path}/rules"
    )
    output_df = spark.read.parquet(f"{tmp_path}/rules").select("keyword", "category")
    assert_same_rows(output_df, odd_archive.rules.items())
