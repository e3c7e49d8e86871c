"""Tests for persisted state after interruptions, replays and out-of-order changes."""

from types import SimpleNamespace

import pytest
from tests.losses import assert_recovers_from_shuffle_loss
from tests.model import made_up
from zonetag.catalog import JOBS
from zonetag.plans.book import Book
from zonetag.session import get_shared_root, new_work_path

# The last table each streaming job writes in a micro-batch.
FINAL_OUTPUT_TABLES = {
    "tag_files": "tagged",
    "maintain_tags": "locations",
    "daily_label_counts": "counts",
    "boundary_crossings": "crossings",
    "tile_occupancy": "tiles",
    "fire_alerts": "alerts",
    "changes_in_active_fires": "matches",
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return Book(
        spark,
        made_up.write_tables(
            tmp_path_factory.mktemp("tables"), made_up.awkward_tables()
        ),
    )


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_path(spark, "test")
    second = new_work_path(spark, "test")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name", ["tag_points", "nearest_boundary_within", "repair_boundaries"]
)
def test_job_recovers_from_lost_shuffle_files(spark, book, name):
    assert_recovers_from_shuffle_loss(spark, lambda: JOBS[name](spark, book.folder))
