"""Topics and sessions at their edges: nothing delivered yet, broken JSON, a second session."""

import subprocess
import sys
from pathlib import Path

import pytest

from tapewire.operators.decode import with_parsed_row
from tapewire.operators.moving_avg import moving_average
from tapewire.plans import jobs, streams
from tapewire.sources.topic import RAW_SCHEMA

ROOT = Path(__file__).resolve().parent.parent


@pytest.mark.parametrize(
    "text, code, data",
    [
        ('{"code":"a","data":[1,2.5,-3e2]}', "a", [1.0, 2.5, -300.0]),
        ('{"code":"a","data":[]}', "a", []),
        ('{"code":"a","data":["NaN"]}', "a", []),
        ('{"code":"a","data":[1,null]}', "a", []),
        ('{"code":"a","data":[1,true]}', "a", []),
        ('{"code":7}', None, []),
        ("{}", None, []),
        ('{"code":"a"} x', None, None),
        ('{"code":"a"}}', None, None),
        ('{"code":"a"}] x', None, None),
        ('{"code":"a"},{"code":"b"}', None, None),
        ("{'code':'a'}", None, None),
        ("[1]", None, None),
        ("null", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_instrument_rows_are_whole_json_objects(spark, text, code, data):
    row = with_parsed_row(spark.createDataFrame([(text,)], "t string"), "t").first()
    assert (row.code, row.data) == (code, data)


@pytest.fixture(scope="module")
def silent_topic(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("silent")
    for table in (jobs.TOPIC_TABLE, jobs.REPLAY_TABLE):
        spark.createDataFrame([], RAW_SCHEMA).coalesce(1).write.parquet(str(folder / table))
    return str(folder)


@pytest.mark.parametrize("job", [jobs.snapshot_view, jobs.trade_view, jobs.position_view, jobs.ordered_trade_view, jobs.duplicate_deliveries])
def test_jobs_on_a_silent_topic(spark, silent_topic, odd_dir, job):
    df = job(spark, silent_topic)
    assert df.collect() == []
    assert df.dtypes == job(spark, odd_dir).dtypes


@pytest.mark.parametrize("job", [streams.trade_view_stream, streams.market_value_moving_avg_stream])
def test_streams_on_a_silent_topic(spark, silent_topic, job):
    assert job(spark, silent_topic).collect() == []


def test_sparse_instance_over_many_days(spark):
    points = spark.range(5000).selectExpr(
        "0 src_partition", "id src_offset", "timestamp_seconds(id * 3000) time", "'a' instance", "cast(id as double) market_value"
    )
    got = moving_average(points).orderBy("src_offset").collect()
    assert [r.moving_avg_15min for r in got] == [(max(0, i - 15) + i) / 2 for i in range(5000)]


def test_decoding_in_a_second_session(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(ROOT)!r})
from pyspark.sql import SparkSession
from tapewire.functions import udfs
for _ in range(2):
    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    df = spark.createDataFrame([(bytearray(b""),)], "k binary")
    assert df.select(udfs.decode_key("k").stream).first()[0] == ""
    spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]
