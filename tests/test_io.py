"""CSV reading and writing: fixed schema, permissive parsing, header checks, round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cyclestats.schemas import TRIP_COLUMNS
from cyclestats.sources.reports import write_report
from cyclestats.sources.trip_csv import (
    check_trip_csv_headers,
    read_checked_trip_csv,
    read_trip_csv,
    read_trip_csv_zoned,
    read_trip_folder,
    write_trip_csv,
)
from cyclestats.sources.weather_csv import read_weather_csv
from tests.compare import same_rows
from tests.rows import trip, trips_df

HEADER = ",".join(TRIP_COLUMNS)
GOOD = "r1,classic_bike,2024-10-07 08:00:00.357,2024-10-07 08:10:00,\"Alder St, North\",1.10,Birch,2.20,40.7,-74.0,40.71,-74.0,member"


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))


def test_permissive_parsing(spark, tmp_path):
    lines = [
        HEADER,
        GOOD,
        "r2,classic_bike,2024-10-07T12:00:00Z,2024-10-32 00:00:00,A,1,B,2,x,-74.0,,,member",
        "r3,classic_bike",
        "",
        GOOD.replace("r1", "r4") + ",extra",
    ]
    write(f"{tmp_path}/a.csv", lines)
    rows = {r.ride_id: r for r in read_trip_csv(spark, f"{tmp_path}/a.csv").collect()}
    assert set(rows) == {"r1", "r2", "r3", "r4"}
    assert rows["r1"].started_at == dt.datetime(2024, 10, 7, 8, 0, 0, 357000)
    assert rows["r1"].start_station_name == "Alder St, North"
    assert (rows["r2"].started_at, rows["r2"].ended_at, rows["r2"].start_lat, rows["r2"].end_lat) == (None, None, None, None)
    assert rows["r2"].start_lng == -74.0
    assert rows["r3"].member_casual is None and rows["r3"].rideable_type == "classic_bike"
    assert rows["r4"].member_casual == "member"


def test_zoned_times(spark, tmp_path):
    lines = [HEADER,
             "z1,classic_bike,2024-10-07T12:00:00Z,2024-10-07 08:10:00,A,1,B,2,40.7,-74.0,40.7,-74.0,member",
             "z2,classic_bike,2024-10-07T14:00:00.5+02:00,2024-10-07T08:10:00,A,1,B,2,40.7,-74.0,40.7,-74.0,member",
             "z3,classic_bike,N/A,2024-10-32 00:00:00,A,1,B,2,40.7,-74.0,40.7,-74.0,member",
             "z4,classic_bike,2024-10-07 12:00:00Z,2024-10-07T14:00:00-0400,A,1,B,2,40.7,-74.0,40.7,-74.0,member"]
    write(f"{tmp_path}/z.csv", lines)
    rows = {r.ride_id: r for r in read_trip_csv_zoned(spark, f"{tmp_path}/z.csv").collect()}
    assert rows["z1"].started_at == dt.datetime(2024, 10, 7, 8, 0)
    assert rows["z1"].ended_at == dt.datetime(2024, 10, 7, 8, 10)
    assert rows["z2"].started_at == dt.datetime(2024, 10, 7, 8, 0, 0, 500000)
    assert rows["z2"].ended_at is None
    assert (rows["z3"].started_at, rows["z3"].ended_at) == (None, None)
    assert (rows["z4"].started_at, rows["z4"].ended_at) == (None, dt.datetime(2024, 10, 7, 14, 0))
    plain = {r.ride_id: r.started_at for r in read_trip_csv(spark, f"{tmp_path}/z.csv").collect()}
    assert plain["z1"] is None


def test_folder_scan_reads_only_direct_csv_files(spark, tmp_path):
    root = f"{tmp_path}/landing"
    write(f"{root}/a.csv", [HEADER, GOOD])
    write(f"{root}/b.txt", [HEADER, GOOD.replace("r1", "t")])
    write(f"{root}/D.CSV", [HEADER, GOOD.replace("r1", "d")])
    write(f"{root}/sub/c.csv", [HEADER, GOOD.replace("r1", "c")])
    assert [r.ride_id for r in read_trip_folder(spark, root).collect()] == ["r1"]
    assert sorted(r.ride_id for r in read_trip_csv(spark, str(tmp_path), recursive=True).collect()) == ["c", "r1"]


def test_header_check(spark, tmp_path):
    root = f"{tmp_path}/in"
    write(f"{root}/good.csv", [HEADER.upper().replace(",", " , "), GOOD, "", GOOD])
    write(f"{root}/only_header.csv", [HEADER])
    write(f"{root}/bad.csv", [",".join(reversed(TRIP_COLUMNS)), GOOD])
    write(f"{root}/empty.csv", [])
    write(f"{root}/skip.CSV", [HEADER, GOOD])
    got = {r.file_name: (r.header_ok, r.data_rows) for r in check_trip_csv_headers(spark, root).collect()}
    assert got == {"good.csv": (True, 2), "only_header.csv": (True, 0), "bad.csv": (False, 1),
                   "empty.csv": (False, 0)}
    assert read_checked_trip_csv(spark, root).count() == 2


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Invented station names covering commas, quotes, Unicode and surrounding spaces.
    rows = [
        trip(ride_id="a", start_station_name="Ärzte Weg, Süd", started_at=dt.datetime(2024, 10, 7, 8, 0, 0, 123456)),
        trip(ride_id="b", start_station_name="  leading and trailing  ", end_station_name='say "hi"'),
        trip(ride_id="c", start_station_name=None, member_casual="member ", start_lat=40.123456789012345),
        trip(ride_id="d", end_station_name="x" * 260, end_lat=None),
    ]
    df = trips_df(spark, rows)
    path = f"{tmp_path}/out"
    write_trip_csv(df, path)
    back = read_trip_csv(spark, path)
    assert same_rows(back, df)
    write_trip_csv(df.limit(1), path)
    assert read_trip_csv(spark, path).count() == 1


def test_report_writer_single_file_and_json(spark, tmp_path):
    df = spark.range(5).select(F.col("id"), F.expr("timestamp_ntz'2024-01-01 00:00:00.000001'").alias("t"))
    write_report(df, f"{tmp_path}/r")
    parts = [p for p in os.listdir(f"{tmp_path}/r") if p.startswith("part-")]
    assert len(parts) == 1
    write_report(df, f"{tmp_path}/j", fmt="json")
    text = open(os.path.join(f"{tmp_path}/j", [p for p in os.listdir(f"{tmp_path}/j") if p.startswith("part-")][0])).read()
    assert "2024-01-01 00:00:00.000001" in text


def test_weather_csv_inference(spark, tmp_path):
    write(f"{tmp_path}/w.csv", ["year,month,day,hour,temp,dwpt,prcp,snow,wspd",
                                "2024,10,7,12,10.5,1,0.0,,3",
                                "2024,10,7,13,,2,,,4.5"])
    rows = read_weather_csv(spark, f"{tmp_path}/w.csv").collect()
    assert rows[0].asDict() == dict(year=2024, month=10, day=7, hour=12, temp=10.5, prcp=0.0, wspd=3.0)
    assert rows[1].temp is None and rows[1].prcp is None


def test_ordered_sample_is_reproducible(spark, tmp_path):
    from cyclestats.sources.reports import write_sample
    df = spark.range(1000).selectExpr("id", "cast(id % 7 as string) AS k").repartition(8)
    assert write_sample(df, f"{tmp_path}/s", n=5, order_by=["id"]) == 5
    back = spark.read.option("header", True).csv(f"{tmp_path}/s").collect()
    assert [int(r.id) for r in back] == [0, 1, 2, 3, 4]


def test_header_check_with_files_split_across_tasks(spark, tmp_path):
    root = f"{tmp_path}/big"
    lines = [HEADER] + [GOOD.replace("r1", f"r{i}") for i in range(3000)] + ["", ""]
    write(f"{root}/big.csv", lines)
    write(f"{root}/bad.csv", [GOOD] + [GOOD] * 500)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(f"{root}/big.csv").rdd.getNumPartitions() > 4
        got = {r.file_name: (r.header_ok, r.data_rows) for r in check_trip_csv_headers(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {"big.csv": (True, 3000), "bad.csv": (False, 500)}


def test_run_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    from cyclestats.storage import checkpoint_root, run_dir
    root = checkpoint_root(spark)
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_header_check_names_files_under_awkward_folders(spark, tmp_path):
    root = f"{tmp_path}/in (v2)+x"
    write(f"{root}/sub dir/a.csv", [HEADER, GOOD])
    got = {r.file_name: (r.header_ok, r.data_rows) for r in check_trip_csv_headers(spark, root).collect()}
    assert got == {"sub dir/a.csv": (True, 1)}
