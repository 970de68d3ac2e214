"""Reading and writing CSV. All file contents are made up for the tests, many of them damaged on purpose."""

import math
import os
from random import Random

import pytest

from curvematch import DataLoadError
from curvematch.operators.ordering import with_row_ids
from curvematch.schemas import double_fields, schema
from curvematch.sources.csv_files import FILE_ORDER_COLUMNS, read_csv, write_csv
from curvematch.sources.upload_files import read_uploads
from tests.frames import make_df
from tests.support import assert_rows, collect_rows

POINTS_SCHEMA = schema(**double_fields("x", "y"))


def test_resolves_columns_by_name_and_parses_special_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffnote,"y",x\r\n"a, ""b""",NA, 1e2\r\n\r\nc,-INF,.5\r\n'
    )
    assert_rows(
        read_csv(spark, str(tmp_path), POINTS_SCHEMA).select("x", "y"),
        [(100, None), (0.5, -math.inf)],
    )


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ([], "empty"),
        ([""], "empty"),
        (["x,y\n"], "empty"),
        (["x,z\n1,2\n"], "lacks required columns: y"),
        (["x,y,y\n1,2,3\n"], "repeats"),
        (["x,y\n1,2\n3\n"], "MALFORMED"),
        (["x,y,note\n1,2,a\n3,4,b,c\n"], "MALFORMED"),
        (["x,y\n1,abc\n"], "holds abc"),
        (["x,y\n1,2f\n"], "holds 2f"),
        (["x,y\n1,2\nx,y\n3,4\n"], "holds x"),
        (["x,y\n1,2\n", "y,x\n3,4\n"], "header"),
        (["x,y\n1,2\n", "x,y,z\n3,4,5\n"], "header"),
    ],
)
def test_invalid_input_raises_data_load_error(spark, tmp_path, files, complaint):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(DataLoadError, match=complaint):
        read_csv(spark, str(tmp_path), POINTS_SCHEMA)


def test_missing_path_raises_data_load_error(spark, tmp_path):
    with pytest.raises(DataLoadError, match="does not exist"):
        read_csv(spark, str(tmp_path / "absent.csv"), POINTS_SCHEMA)
    with pytest.raises(DataLoadError, match="does not exist"):
        read_uploads(spark, str(tmp_path / "absent"))


def test_doubles_round_trip_without_precision_loss(spark, tmp_path):
    rng = Random(0)
    values = [5e-324, 1.7976931348623157e308, 2e23, -0.0, math.inf, -math.inf, None]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300) for _ in range(2000)]
    write_csv(
        make_df(spark, [(x, math.nan) for x in values], POINTS_SCHEMA).repartition(3),
        str(tmp_path / "out"),
    )
    actual_rows = collect_rows(read_csv(spark, str(tmp_path / "out"), POINTS_SCHEMA))
    assert sorted(map(repr, actual_rows)) == sorted(repr((x, None)) for x in values)
    lines = {
        line
        for path in tmp_path.glob("out/*.csv")
        for line in path.read_text().splitlines()
    }
    assert {"x,y", "inf,NA", "-inf,NA", "NA,NA"} <= lines


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "x,y\n" + "".join(f"{line},0\n" for line in range(1, 2001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    numbered_df = with_row_ids(
        read_csv(session, str(tmp_path), POINTS_SCHEMA, ordered=True),
        *FILE_ORDER_COLUMNS,
    )
    assert_rows(
        numbered_df.select("id", "x"), [(line, line) for line in range(1, 2001)]
    )


def test_lists_folder_once_without_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    def count_jvm_calls(n_files):
        for index in range(n_files):
            path = tmp_path / f"{n_files} at 100%" / str(index) / "test.csv"
            path.parent.mkdir(parents=True)
            path.write_text("x,y\n1,2" if index else "")
        commands.clear()
        files_df = read_uploads(spark, str(path.parent.parent)).files
        n_calls = commands.count("c")
        assert files_df.count() == n_files and not any(
            name.endswith(".csv") for name in files_df.inputFiles()
        )
        return n_calls

    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: commands.append(cmd[0]) or original_send(cmd, **kwargs),
    )
    assert count_jvm_calls(10) + 300 > count_jvm_calls(310)
