import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from eventlens.schema import EVENT_COLUMNS, N_FIELDS
from eventlens.sources.tables import read_event_lines, read_export_files


def line(values: dict) -> str:
    tokens = [""] * N_FIELDS
    for name, value in values.items():
        tokens[EVENT_COLUMNS.index(name)] = value
    return "\t".join(tokens)


def write_file(landing, file_id, lines, arrival):
    folder = os.path.join(landing, f"file_id={file_id}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "export.CSV")
    with open(path, "w") as f:
        f.write("\n".join(lines))
    stamp = arrival.timestamp()
    os.utime(path, (stamp, stamp))


def event(i, date, known=True):
    values = dict(globalEventID=str(i), goldstein="1.0", avgTone="1.0", quadClass="1", dateAdded=date)
    if known:
        values.update(actor1Geo_countryCode="US", actor1Code_religion1Code="CHR")
    return line(values)


# One file per micro-batch, in arrival order: opens window 0; an out-of-order
# row in the still-open window; opens window 1; a spacer; a row late for its
# 10-day window but on time for 200 days; a file with no known actor.
ARRIVALS = [
    ["20170203", "20170208"],
    ["20170205"],
    ["20170213"],
    ["20170214"],
    ["20170206"],
]


def land_scenario(landing):
    base = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)
    n = 0
    for k, dates in enumerate(ARRIVALS):
        lines = []
        for date in dates:
            n += 1
            lines.append(event(n, date))
        write_file(landing, 100 + k, lines, base + dt.timedelta(hours=k))
    write_file(landing, 105, [event(99, "20170223", known=False)], base + dt.timedelta(hours=5))


def counts(profiles):
    return {(r.window_days, r.windowIndex): r["count"] for r in profiles.collect()}


def land_tables(spark, data_dir, landing, file_ids=None):
    """Write each delivered file of the line table under ``landing`` with its arrival time."""
    lines = read_event_lines(spark, data_dir)
    if file_ids is not None:
        lines = lines.where(F.col("file_id").isin(list(file_ids)))
    lines.repartition("file_id").sortWithinPartitions("file_id", "line_no").select("file_id", "line").write.mode(
        "append"
    ).partitionBy("file_id").text(landing)
    for row in read_export_files(spark, data_dir).collect():
        folder = os.path.join(landing, f"file_id={row.file_id}")
        if (file_ids is None or row.file_id in file_ids) and os.path.isdir(folder):
            for name in os.listdir(folder):
                if not name.startswith((".", "_")):
                    stamp = row.arrived_at.timestamp()
                    os.utime(os.path.join(folder, name), (stamp, stamp))


@pytest.fixture(scope="module")
def feed_sf01(spark, data_root, tmp_path_factory):
    data_dir = os.path.join(data_root, "sf0.1")
    landing = str(tmp_path_factory.mktemp("feed") / "landing")
    land_tables(spark, data_dir, landing)
    return data_dir, landing


def test_live_query_appends_closed_windows(spark, scratch_dir):
    from eventlens.streaming.live import start_live_profiles

    land_scenario(os.path.join(scratch_dir, "landing"))
    out = os.path.join(scratch_dir, "live10")
    query = start_live_profiles(spark, os.path.join(scratch_dir, "landing"), out, os.path.join(scratch_dir, "ck10"), 10)
    query.awaitTermination()
    got = {(r.windowIndex, r["count"]) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 3), (1, 2)}
    out200 = os.path.join(scratch_dir, "live200")
    query = start_live_profiles(spark, os.path.join(scratch_dir, "landing"), out200, os.path.join(scratch_dir, "ck200"), 200)
    query.awaitTermination()
    assert spark.read.schema("count bigint").parquet(out200).count() == 0


def test_live_state_stays_small_in_a_session_with_many_partitions(spark, scratch_dir):
    from eventlens.streaming.live import STATE_PARTITIONS, start_live_profiles

    land_scenario(os.path.join(scratch_dir, "landing"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        query = start_live_profiles(spark, os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "ck"), 10, 16)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(os.path.join(scratch_dir, "ck", "state", "0")) if name.isdigit()]
    assert len(parts) == STATE_PARTITIONS
