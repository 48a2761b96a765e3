"""Trip exports in zip archives, on invented rows."""

import zipfile

from cyclestats.schemas import TRIP_COLUMNS
from cyclestats.sources import trip_zip
from cyclestats.sources.trip_csv import read_trip_csv


def test_archives_read_like_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trip_zip, "BATCH_CHARS", 50)
    header = ",".join(TRIP_COLUMNS)
    good = 'r1,classic_bike,2024-10-01 08:00:00.5,2024-10-01 08:10:00,"A, ""B"" St",1.10,é,2.20,40.7,-74,40.71,-74.1,member'
    files = {
        "a/one.csv": "\n".join([header, good, "", "  ", good + ",more", "r2,short", good.replace("2024", "20x4"), '"r3']),
        "b/two.csv": f"\r\n{header}\r\n{good}\r\n{good}",
        "empty.csv": "",
        "header.csv": header,
        "notes.txt": f"{header}\n{good}",
        "loud.CSV": f"{header}\n{good}",
    }
    (tmp_path / "zips").mkdir()
    for i, (name, text) in enumerate(files.items()):
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        with zipfile.ZipFile(tmp_path / "zips" / f"{i % 2}.zip", "a") as archive:
            archive.writestr(name, text)
    rows = trip_zip.read_zipped_trip_csv(spark, str(tmp_path / "zips"))
    plain = read_trip_csv(spark, str(tmp_path / "files"), recursive=True)
    assert rows.drop("file_name").schema == plain.schema
    assert sorted(map(repr, rows.drop("file_name").collect())) == sorted(map(repr, plain.collect()))
    assert sorted(r.file_name for r in rows.collect()) == ["a/one.csv"] * 5 + ["b/two.csv"] * 2
