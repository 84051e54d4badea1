"""Binary and archive sources, EXIF extraction and operator laws."""
import os
import struct
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.functions import exif
from kestrel.operators import relational, user_code
from kestrel.plans import images
from kestrel.sources import archives
from kestrel.sources.csv import read_csv_headerless, write_csv_headerless


def tiff(order: str, entries, sub_entries=(), pointer=exif.EXIF_POINTER):
    """A TIFF block with IFD0 and an optional EXIF sub-directory (made up for the test)."""
    o = "<" if order == "II" else ">"
    head = order.encode() + struct.pack(o + "HI", 42, 8)

    def ifd(start, items):
        data_at = start + 2 + 12 * len(items) + 4
        body, extra = struct.pack(o + "H", len(items)), b""
        for tag, typ, value in items:
            if typ == 2:
                raw = value.encode() + b"\x00"
                count = len(raw)
            elif typ == 3:
                raw, count = struct.pack(o + "H", value), 1
            elif typ == 4:
                raw, count = struct.pack(o + "I", value), 1
            else:
                raw, count = struct.pack(o + "II", *value), 1
            if len(raw) <= 4:
                body += struct.pack(o + "HHI", tag, typ, count) + raw.ljust(4, b"\x00")
            else:
                body += struct.pack(o + "HHII", tag, typ, count, data_at + len(extra))
                extra += raw
        return body + struct.pack(o + "I", 0) + extra

    first = ifd(8, list(entries) + ([(pointer, 4, 0)] if sub_entries else []))
    if sub_entries:
        sub_at = 8 + len(first)
        first = ifd(8, list(entries) + [(pointer, 4, sub_at)])
        return head + first + ifd(sub_at, sub_entries)
    return head + first


def jpeg(tiff_block=None, cut=None):
    out = b"\xff\xd8"
    if tiff_block is not None:
        body = b"Exif\x00\x00" + tiff_block
        out += b"\xff\xe1" + struct.pack(">H", len(body) + 2) + body
    out += b"\xff\xdb\x00\x04\x00\x00\xff\xda\x00\x02" + b"\x12\x34\xff\xd9"
    return out[:cut] if cut else out


def test_exif_both_byte_orders_and_defaults(spark):
    main = [(0x010F, 2, "Cam"), (exif.ORIENTATION, 3, 6), (exif.DATETIME, 2, "2024:01:02 03:04:05")]
    sub = [(exif.EXPOSURE_TIME, 5, (1, 250)), (exif.EXIF_WIDTH, 4, 4000), (exif.EXIF_HEIGHT, 3, 3000)]
    full_ii, full_mm = jpeg(tiff("II", main, sub)), jpeg(tiff("MM", main, sub))
    files = spark.createDataFrame(pd.DataFrame({
        "path": ["ii.jpg", "mm.jpg", "plain.jpg", "cut.jpg", "empty.jpg", "png.jpg"],
        "content": [full_ii, full_mm, jpeg(), full_ii[:40], b"", b"\x89PNG\r\n\x1a\n0000"]}))
    rows = {r.path: r for r in images.image_metadata(files).collect()}
    for p in ("ii.jpg", "mm.jpg"):
        r = rows[p]
        assert (r.datetime, r.width, r.height, r.orientation, r.has_error, r.error) == (
            "2024:01:02 03:04:05", 4000, 3000, 6, False, None)
        assert abs(r.exposure_s - 1 / 250) < 1e-15
    assert tuple(rows["plain.jpg"])[1:] == ("", 0.0, 0, 0, 1, False, None)
    for p in ("cut.jpg", "empty.jpg", "png.jpg"):
        assert rows[p].has_error and rows[p].error and tuple(rows[p])[1:6] == ("", 0.0, 0, 0, 1)
    tags = {r.path: r.tags for r in images.image_exif_tags(files).collect()}
    assert tags["mm.jpg"]["Make"] == "Cam" and tags["mm.jpg"]["ExposureTime"] == "1/250"
    assert tags["plain.jpg"] == {}


def test_zipped_lines_round_trip(spark, scratch):
    members = {"a.csv": "h\r\nx,1\r\n\r\n", "b.csv": "only\rcr\nmixed", "empty.csv": ""}
    with zipfile.ZipFile(os.path.join(scratch, "d.zip"), "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    rows = archives.read_zipped_lines(spark, scratch).collect()
    got = sorted((r.member, r.line_no, r.value, r.member_size) for r in rows)
    assert got == [("a.csv", 1, "h", 10), ("a.csv", 2, "x,1", 10), ("a.csv", 3, "", 10),
                   ("b.csv", 1, "only", 13), ("b.csv", 2, "cr", 13), ("b.csv", 3, "mixed", 13)]


def test_headerless_csv_round_trip_keeps_nulls_and_spaces(spark, scratch):
    # made-up lyrics with newlines, quotes and surrounding spaces
    src = spark.createDataFrame(
        [(1, "a", 1999, "x-y", None, 'line one\n"quoted", two '), (2, "b", None, "x-y", "Pop", ""),
         (3, "c", 67, "z", "Rock", None)],
        "id bigint, title string, year int, artist string, genre string, text string")
    write_csv_headerless(src, scratch + "/csv")
    back = read_csv_headerless(spark, scratch + "/csv", src.columns)
    back = back.select(*[F.col(c).cast(t) for c, t in src.dtypes])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_reduce_by_key_independent_of_grouping(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "state string, temp_sum long, readings long")

    def add(p):
        return {"temp_sum": int(p["temp_sum"].sum()), "readings": int(p["readings"].sum())}

    want = {r.state: (r.s, r.n) for r in df.groupBy("state").agg(F.sum("temp_sum").alias("s"),
                                                                  F.count(F.lit(1)).alias("n")).collect()}
    for parts in (1, 5, 37):
        got = user_code.reduce_by_key(df.repartition(parts), ["state"], ["temp_sum", "readings"], add,
                                      "state string, temp_sum long, readings long", salts=4, flush_keys=3)
        assert {r.state: (r.temp_sum, r.readings) for r in got.collect()} == want


def test_rank_all_matches_global_window(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 101).alias("v"), F.col("id"))
    ranked = relational.rank_all(df.repartition(9), [F.col("v").desc(), F.col("id").asc()])
    got = sorted((r["rank"], r.v, r.id) for r in ranked.collect())
    want = sorted(df.collect(), key=lambda r: (-r.v, r.id))
    assert [(g[1], g[2]) for g in got] == [(w.v, w.id) for w in want]
    assert [g[0] for g in got] == list(range(1, 501))


def test_mark_listed_never_repeats_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "word string")
    lookup = spark.createDataFrame([("a",), ("a",)], "word string")
    rows = sorted(map(tuple, relational.mark_listed(df, lookup, "word", "hit").collect()))
    assert rows == [("a", True), ("a", True), ("b", False)]


def test_image_folder_read_whole(spark, scratch):
    folder = os.path.join(scratch, "imgs", "batch")
    os.makedirs(folder)
    main = [(exif.ORIENTATION, 3, 3)]
    with open(os.path.join(folder, "a.jpg"), "wb") as fh:
        fh.write(jpeg(tiff("MM", main)))
    with open(os.path.join(folder, "b.JPG"), "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an image")
    files = images.read_image_folder(spark, os.path.join(scratch, "imgs"))
    rows = {os.path.basename(r.path): r for r in images.image_metadata(files).collect()}
    assert set(rows) == {"a.jpg", "b.JPG"}
    assert rows["a.jpg"].orientation == 3 and not rows["a.jpg"].has_error and rows["b.JPG"].has_error


def test_gps_directory_tags(spark):
    gps = [(0x01, 2, "N"), (0x02, 5, (48, 1))]
    content = jpeg(tiff("II", [(0x010F, 2, "Cam")], gps, pointer=exif.GPS_POINTER))
    tags, error = exif.read_all_tags(content)
    assert error is None and tags["Make"] == "Cam"
    assert tags["GPSLatitudeRef"] == "N" and tags["GPSLatitude"] == "48/1"
    files = spark.createDataFrame(pd.DataFrame({"path": ["g.jpg"], "content": [content]}))
    assert images.image_exif_tags(files).first().tags["GPSLatitudeRef"] == "N"


def test_operators_on_empty_input(spark):
    empty = spark.createDataFrame([], "state string, temp_sum long, readings long")
    ranked = relational.rank_all(empty, [F.col("temp_sum").desc(), F.col("state").asc()])
    assert ranked.count() == 0 and "rank" in ranked.columns

    def add(p):
        return {"temp_sum": int(p["temp_sum"].sum()), "readings": int(p["readings"].sum())}

    merged = user_code.reduce_by_key(empty, ["state"], ["temp_sum", "readings"], add,
                                     "state string, temp_sum long, readings long")
    assert merged.count() == 0


def test_images_with_data_behind_their_end_are_whole(spark, sf001):
    files = spark.read.parquet(f"{sf001}/image_files.parquet").select("path", "content")
    longer = files.withColumn("content", F.concat("content", F.lit(bytes(range(1, 200)))))
    before = {row.path: row for row in images.image_metadata(files).collect()}
    for row in images.image_metadata(longer).collect():
        assert row == before[row.path] or before[row.path].has_error


def test_camera_report_counts_every_image(spark, sf001):
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    expected = {}
    for row in files.collect():
        tags, error = exif.read_exif(bytes(row.content))
        found = expected.setdefault(tags.get(0x010F, "unknown"), [0, 0, [], []])
        found[0] += 1
        found[1] += error is not None
        found[2] += [tags[0x0132]] if tags.get(0x0132) else []
        found[3] += [tags[0x829A][0] / tags[0x829A][1]] if tags.get(0x829A, (1, 0))[1] else []
    rows = images.camera_report(files).collect()
    assert {r.make: (r.images, r.broken, r.first_taken, r.last_taken) for r in rows} == {
        make: (n, broken, min(taken, default=None), max(taken, default=None)) for make, (n, broken, taken, _) in expected.items()}
    for row in rows:
        exposures = expected[row.make][3]
        assert row.mean_exposure_s == (pytest.approx(sum(exposures) / len(exposures)) if exposures else None)
