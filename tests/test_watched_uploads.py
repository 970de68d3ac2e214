"""A watched folder of CSV files. All are made up for the tests: candidate yN is N * x, and the series are lines."""

import json
import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from curvematch.schemas import CANDIDATE_COLUMNS
from curvematch.sources.upload_files import read_upload_files, watch_upload_folder
from curvematch.streaming.batches import StreamConfig, for_each_batch
from tests.limits import setting
from tests.support import assert_rows, count_job_group_tasks, count_action_tasks

IDEAL_CSV = "\n".join(
    [
        ",".join(["x", *CANDIDATE_COLUMNS]),
        *(",".join(str(n * x) for n in [1, *range(1, 51)]) for x in (1, 2)),
    ]
)
POINTS_CSV = "x,y\n1,2\n1,3\n2,6"


def make_training_csv(slope):
    return "\n".join(["x,y1,y2,y3,y4", *(f"{x}" + f",{slope * x}" * 4 for x in (1, 2))])


@pytest.fixture
def upload(tmp_path):
    """Return a function that writes files to the landing folder, with mtimes one second apart unless `mtime` is given."""
    timestamps = count(1_000)

    def write_files(files, mtime=None):
        paths = [tmp_path / "landing" / name for name in files]
        for path, text in zip(paths, files.values(), strict=True):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
            os.utime(path, (0, mtime or next(timestamps)))
        return list(map(str, paths))

    return write_files


def test_large_upload_is_split_into_byte_ranges(spark, upload):
    paths = upload(
        {
            "7/test.csv": "x,y\n" + "".join(f"1,{y}\n" for y in range(1, 2_001)),
            "8/test.csv": POINTS_CSV,
        }
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        uploads = read_upload_files(spark, paths[:1])
    assert uploads.ranges.count() > 10
    lines = uploads.data_lines(uploads.headers(), ["file_id"]).drop("file_id")
    assert_rows(lines, [(y, f"1,{y}") for y in range(1, 2_001)])


def test_small_files_are_discovered_and_read_without_one_task_per_file(
    spark, tmp_path, upload
):
    paths = upload({f"{i}/test.csv": POINTS_CSV for i in range(300)})
    discovered_files = []
    file_stream = watch_upload_folder(spark, str(tmp_path / "landing"), {})
    query = for_each_batch(
        file_stream,
        StreamConfig(str(tmp_path / "progress")),
        lambda batch_df, _: discovered_files.extend(batch_df.collect()),
    )
    query.awaitTermination()
    assert (
        len(discovered_files) == 300
        and 0 < count_job_group_tasks(spark, str(query.runId)) < 300
    )
    assert count_action_tasks(spark, lambda: read_upload_files(spark, paths)) < 300
    assert (
        file_stream.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    )
