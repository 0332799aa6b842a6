"""Tests for document jobs on listings and on disk, using synthetic documents and model replies."""

import sys
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dataproof.operators.documents import descriptions, files, keywords, narratives
from dataproof.operators.models.clients import local_model
from dataproof.plans.documents import jobs
from dataproof.sources.folders import list_folder, write_files
from tests.support import collect_sorted_rows, table, write_tables

# Stub PDF converter: prints its input in upper case and fails on an empty file.
UPPERCASE_COMMAND = (
    sys.executable,
    "-c",
    "import sys; print(sys.stdin.read().upper() or 1 / 0, end='')",
)


def pdf(path, *pages):
    return {"path": path, "page_texts": list(pages)}


def make_recording_model(log_dir):
    log_dir.mkdir()

    def client(request):
        (log_dir / uuid.uuid4().hex).write_text(request.prompt)
        return "ERROR: refused" if "secret" in request.prompt else "Explore it.\n"

    return local_model(client)


def read_recorded_prompts(log_dir):
    return sorted(path.read_text() for path in log_dir.iterdir())


@pytest.fixture
def decks(tmp_path):
    listing = [
        pdf("slides/b.pdf", "one", "two"),
        pdf("slides/a.pdf", "intro"),
        pdf("slides/c.pdf", "secret"),
        pdf("slides/blank.pdf", "\n"),
        {"path": "slides/a.jpg"},
        {"path": "slides/notes/talk.md", "content": "-\n" * 14 + "body\n"},
    ]
    return write_tables(tmp_path / "in", deck_files=listing)


@pytest.fixture
def real_folder(tmp_path):
    contents = {"a b+%20.pdf": "one\ftwo\f", "_empty.pdf": "", ".hidden.pdf": "x"}
    contents["ü/n.md"] = "\n" * 14 + "é \r\n"
    folder = tmp_path / "my slides é"
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_describe_pdf_folder_writes_index_and_summary(spark, decks, tmp_path):
    model = make_recording_model(tmp_path / "calls")
    jobs.describe_pdf_folder(spark, decks, f"{tmp_path}/out", model=model).collect()
    prompts = read_recorded_prompts(tmp_path / "calls")
    assert len(prompts) == 3 and "Title: b.pdf\nContent:\none\ntwo\n" in prompts[1]
    index = "".join(
        path.read_text() for path in sorted(tmp_path.glob("out/entries/part-*"))
    )
    assert index == "[a.pdf]\nExplore it.\n\n[b.pdf]\nExplore it.\n\n"
    summary = spark.read.parquet(f"{tmp_path}/out/summary").first().asDict()
    assert summary == {"generated": 2, "failed": 2}


def test_rerun_calls_model_only_for_new_documents(spark, decks, tmp_path):
    model = make_recording_model(tmp_path / "calls")

    def run_job(paths):
        return jobs.describe_documents(
            spark, decks, f"{tmp_path}/out", paths, model=model
        ).count()

    assert run_job("slides/notes/talk.md") == 1
    assert run_job(None) == 6
    assert run_job(["slides/a.pdf", "slides/a.jpg"]) == 2
    assert len(read_recorded_prompts(tmp_path / "calls")) == 4


def test_unknown_path_raises(spark, decks):
    with pytest.raises(FileNotFoundError, match="slides/z.pdf"):
        jobs.describe_documents(spark, decks, paths=["slides/a.pdf", "slides/z.pdf"])


@pytest.mark.parametrize("job", [jobs.describe_pdf_folder, jobs.generate_thumbnails])
def test_missing_folder_raises_and_folder_without_pdfs_returns_empty(spark, decks, job):
    assert job(spark, decks, folder="slides/notes").isEmpty()
    with pytest.raises(FileNotFoundError):
        job(spark, decks, folder="slide")


def test_existing_previews_are_skipped_and_not_overwritten(spark, decks, tmp_path):
    def run_job(label):
        def render(pdfs_df):
            return pdfs_df.withColumn("preview", F.lit(label))

        jobs.generate_thumbnails(spark, decks, f"{tmp_path}/out", render=render)
        return spark.read.parquet(f"{tmp_path}/out/summary").first().asDict()

    assert run_job("first") == {"generated": 3, "failed": 0, "skipped": 1}
    assert run_job("second") == {"generated": 0, "failed": 0, "skipped": 4}
    previews_df = spark.read.parquet(f"{tmp_path}/out/previews")
    assert collect_sorted_rows(previews_df.select("preview")) == [("first",)] * 3


def test_on_disk_listing_includes_hidden_and_empty_files(spark, decks, real_folder):
    listing_df = jobs.list_files(
        spark, decks, real_folder, on_disk=True, patterns=["*.pdf", "*.md"]
    )
    assert collect_sorted_rows(listing_df) == [
        ("*.md", None, None, 0),
        ("*.pdf", ".hidden.pdf", 1, 3),
        ("*.pdf", "_empty.pdf", 0, 3),
        ("*.pdf", "a b+%20.pdf", 8, 3),
    ]
    with pytest.raises(FileNotFoundError):
        jobs.list_files(spark, decks, f"{real_folder}/gone", on_disk=True)


def test_describes_on_disk_markdown_file(spark, decks, real_folder):
    path = f"{real_folder}/ü/n.md"
    descriptions_df = jobs.describe_documents(
        spark, decks, paths=path, folder=real_folder, on_disk=True
    )
    assert collect_sorted_rows(descriptions_df) == [
        (path, "markdown", "é \r", "generated", 1, "Explore n.md.")
    ]


def test_reads_on_disk_pdfs_with_converter(spark, real_folder):
    contents_df = files.with_contents(
        list_folder(spark, real_folder), real_folder, UPPERCASE_COMMAND
    )
    assert collect_sorted_rows(
        descriptions.extract_first_pages(contents_df).drop("path")
    ) == [
        ("extracted", 1, "X"),
        ("extracted", 2, "ONE\nTWO"),
        ("unreadable", None, None),
    ]


def test_thumbnails_are_written_next_to_pdfs_and_not_overwritten(
    spark, decks, real_folder, tmp_path
):
    def run_job():
        render = files.make_image_renderer(real_folder, UPPERCASE_COMMAND)
        jobs.generate_thumbnails(
            spark, decks, f"{tmp_path}/out", real_folder, True, render
        )
        return {
            path.name: path.read_bytes() for path in Path(real_folder).glob("*.jpg")
        }

    assert run_job() == {"a b+%20.jpg": b"ONE\fTWO\f"}
    Path(real_folder, "a b+%20.jpg").write_bytes(b"retouched")
    assert run_job() == {"a b+%20.jpg": b"retouched"}


def test_text_scan_writes_one_file_per_document_inside_output_dir(spark, tmp_path):
    documents = [
        {"path": path, "content": path} for path in ("slides/_a b.md", "../../out.md")
    ]
    data_dir = write_tables(tmp_path / "in", deck_files=documents)
    scanned_df = jobs.text_scan(spark, data_dir, f"{tmp_path}/out")
    assert all(row.path == row.text for row in scanned_df.collect())
    written_paths = list(tmp_path.rglob("*.md"))
    assert len(written_paths) == 2
    assert all(
        path.is_relative_to(tmp_path / "out/documents") for path in written_paths
    )
    assert (
        Path(tmp_path, "out/documents/slides/_a b.md").read_text() == "slides/_a b.md"
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = table(spark, "relative string, data binary", [("../x", b"")])
    with pytest.raises(Exception, match="Cannot store a file"):
        write_files(traversal_df, f"{tmp_path}/folder")


def test_agents_process_every_narrative_passage(spark, tmp_path):
    def agent(request):
        passage = request.context["passage"]
        if request.context["agent"] == "summary":
            return passage.strip()
        if request.context["agent"] == "topics":
            return "ERROR: refused" if "Lima" in passage else "\n".join(passage.split())
        return "\n".join(filter(str.istitle, passage.split())) or "NONE"

    narrative = "Oslo rain wind rain snow rain wind hail Lima heat " + "x" * 12
    texts_df = table(
        spark, "id long, text string", [(1, narrative), (2, " \n"), (3, None)]
    )
    enriched_df = narratives.enrich(
        texts_df, "id", local_model(agent), f"{tmp_path}/replies", 10, 2
    )
    assert collect_sorted_rows(enriched_df.drop("text")) == [
        (1, ["rain", "wind"], ["Oslo", "Lima"], narrative[:-2] + " xx", 1),
        (2, None, None, None, 0),
        (3, None, None, None, 0),
    ]


def test_offline_enrichment_uses_only_source_text(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    enriched_rows = (
        jobs.enrich_narratives(spark, sample_dir).join(documents_df, "doc_id").collect()
    )
    assert len(enriched_rows) == documents_df.count()
    for row in filter(lambda row: (row.text or "").strip(), enriched_rows):
        assert row.failed_calls == 0 and set(row.summary) <= set(row.text + " ")
        assert all(topic in row.text.lower() for topic in row.topics.split(", "))
        assert all(entity in row.text for entity in row.entities.split(", "))


def test_failed_thumbnail_is_counted_and_retried(spark, decks, real_folder, tmp_path):
    def run_job(command):
        render = files.make_image_renderer(real_folder, command)
        jobs.generate_thumbnails(
            spark, decks, f"{tmp_path}/out", real_folder, True, render
        )
        return tuple(spark.read.parquet(f"{tmp_path}/out/summary").first())

    assert run_job((sys.executable, "-c", "1 / 0")) == (0, 2, 0)
    assert run_job(UPPERCASE_COMMAND) == (1, 1, 0)
    assert Path(real_folder, "a b+%20.jpg").exists()


def test_timed_out_conversion_is_retried_on_rerun(spark, real_folder, tmp_path):
    def collect_statuses(command, timeout_seconds):
        listing_df = list_folder(spark, real_folder).filter("size_bytes = 8")
        contents_df = files.with_contents(
            listing_df, real_folder, command, 3, timedelta(seconds=timeout_seconds)
        )
        descriptions_df = descriptions.generate_descriptions(
            contents_df, local_model(lambda _: "See."), f"{tmp_path}/out"
        )
        return collect_sorted_rows(descriptions_df.select("status", "excerpt"))

    slow_command = (sys.executable, "-c", "import time; time.sleep(9)")
    assert collect_statuses(slow_command, 0.1) == [("timed_out", "")]
    echo_pages_command = (
        sys.executable,
        "-c",
        "import sys; print(sys.argv[1])",
        "{pages}",
    )
    assert collect_statuses(echo_pages_command, 60) == [("generated", "3")]


def test_pdf_extraction_includes_hidden_files_and_uppercase_extensions(spark, tmp_path):
    paths = ["slides/.a.pdf", "slides/b.PDF", "slides/c.pdf"]
    data_dir = write_tables(tmp_path, deck_files=[pdf(path, "text") for path in paths])
    assert [
        row[0] for row in collect_sorted_rows(jobs.pdf_text_extraction(spark, data_dir))
    ] == paths


def test_rerun_excludes_documents_deleted_from_source(spark, tmp_path):
    for name in ("old.md", "new.md"):
        data_dir = write_tables(
            tmp_path / name, deck_files=[{"path": name, "content": "text"}]
        )
        assert collect_sorted_rows(
            jobs.text_scan(spark, data_dir, f"{tmp_path}/out")
        ) == [(name, name, "text")]
    assert files.read_text_files(spark, f"{tmp_path}/out/documents", ".md").count() == 2


def test_enrich_reprocesses_edited_text_and_deduplicates_model_calls(spark, tmp_path):
    model = make_recording_model(tmp_path / "calls")
    for text, expected_calls in (
        ("First text.", 3),
        ("First text.", 3),
        ("Edited text.", 6),
    ):
        texts_df = table(spark, "id long, text string", [(1, text), (2, text)])
        enriched_df = narratives.enrich(texts_df, "id", model, f"{tmp_path}/replies")
        assert (
            collect_sorted_rows(enriched_df.select("summary")) == [("Explore it.",)] * 2
        )
        assert len(read_recorded_prompts(tmp_path / "calls")) == expected_calls


def test_topics_and_entities_use_corpus_wide_statistics(spark, tmp_path):
    texts = [
        "The day was long. The ferry left for Oslo.",
        "Oslo has the ferry.",
        "The day.",
        None,
    ]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    assert collect_sorted_rows(jobs.enrich_narratives(spark, data_dir)) == [
        (0, "day, ferry, oslo, the", "Oslo", "The ferry left for Oslo.", 0),
        (1, "ferry, oslo, the", "Oslo", "Oslo has the ferry.", 0),
        (2, "day, the", "", "The day.", 0),
        (3, None, None, None, 0),
    ]


def test_partition_count_scales_with_text_size_without_changing_annotations(
    spark, monkeypatch
):
    # Synthetic narratives with frequent and rare words.
    places = [
        f"Port{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    rows = [
        (n, f"The day was long. The ferry left for {places[n // 2]}.")
        for n in range(200)
    ]
    texts_df = table(spark, "id long, text string", rows)
    expected = collect_sorted_rows(keywords.extract_annotations(texts_df, "id"))
    monkeypatch.setattr(keywords, "_TEXT_BYTES_PER_TASK", 250, raising=False)
    monkeypatch.setattr(keywords, "_BROADCAST_WORDS", 20, raising=False)
    annotations_df = keywords.extract_annotations(texts_df, "id").withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_rows(annotations_df)
    assert [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual}) >= 32
