"""Generate first-page previews for PDFs that do not have one yet."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.paths import output_path
from dataproof.operators.documents.listing import list_files_with_suffix
from dataproof.operators.incremental import process_pending, get_pending_inputs

Renderer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ThumbnailRun:
    """The `actions` taken by one run, and the `previews` stored by this and earlier runs.

    Each action row has a PDF's `path`, `output_path`, `action` ('generate', 'fail' or 'skip') and
    newly rendered `preview`.
    """

    actions: DataFrame
    previews: DataFrame

    def counts(self) -> DataFrame:
        """Return one row of `generated`, `failed` and `skipped` counts."""
        names = {"generate": "generated", "fail": "failed", "skip": "skipped"}
        return self.actions.agg(
            *(
                F.count_if(F.col("action") == action).alias(name)
                for action, name in names.items()
            )
        )


def first_page_text(pdfs: DataFrame) -> DataFrame:
    """Render the first page's text as the `preview`, for listings without PDF bytes."""
    return pdfs.withColumn("preview", F.get("page_texts", 0))


def make_thumbnails(
    listing: DataFrame, folder: str, store_path: str, render: Renderer
) -> ThumbnailRun:
    """Render and store a preview for each PDF in `folder` whose `output_path` does not exist yet.

    `render` receives only the listing rows that need a preview and adds a `preview` column. An
    output exists if it is in the listing, regardless of size or age, or an earlier run stored it.
    Existing outputs are never overwritten. Rows that `render` marks as `failed` stay pending.
    """
    run_id = F.lit(uuid.uuid4().hex)

    def render_batch(batch: DataFrame) -> DataFrame:
        rendered = render(batch.withColumn("failed", F.lit(False)))
        return rendered.select(
            "output_path", "path", "preview", "failed", run_id.alias("run_id")
        )

    pdfs = _pdfs_with_outputs(listing, folder)
    succeeded = ~F.col("failed")
    existing = listing.select(F.col("path").alias("output_path"))
    pending = get_pending_inputs(pdfs, existing, ["output_path"])
    stored = process_pending(
        pending, ["output_path"], render_batch, store_path, is_done=succeeded
    )
    attempted = stored.filter(F.col("run_id") == run_id)
    action = F.when(succeeded, "generate").when(~succeeded, "fail").otherwise("skip")
    actions = pdfs.join(attempted, ["path", "output_path"], "left").select(
        "path", "output_path", action.alias("action"), "preview"
    )
    return ThumbnailRun(actions, stored.filter(succeeded))


def find_invalid_thumbnails(listing: DataFrame, folder: str) -> DataFrame:
    """Return the invalid thumbnails in `folder`, which `make_thumbnails` never repairs.

    `problem` is the first that applies: 'orphaned' (no PDF), 'empty' (zero bytes) or 'outdated'
    (older than the PDF at `pdf_path`).
    """
    pdfs = _pdfs_with_outputs(listing, folder).select(
        F.col("output_path").alias("path"),
        F.col("path").alias("pdf_path"),
        F.col("modified_at").alias("pdf_modified_at"),
    )
    problem = (
        F.when(F.col("pdf_path").isNull(), "orphaned")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("modified_at") < F.col("pdf_modified_at"), "outdated")
    )
    return (
        list_files_with_suffix(listing, folder, ".jpg")
        .join(pdfs, "path", "left")
        .select("path", "pdf_path", problem.alias("problem"))
        .dropna(subset="problem")
    )


def _pdfs_with_outputs(listing: DataFrame, folder: str) -> DataFrame:
    pdfs = list_files_with_suffix(listing, folder, ".pdf")
    return pdfs.withColumn("output_path", output_path(F.col("path"), ".pdf", ".jpg"))
