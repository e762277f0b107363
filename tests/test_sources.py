import os

import pytest
from rowforge.plans.datasets import compacted_lines
from rowforge.plans.traffic import traffic_file_index
from rowforge.sources.archives import archive_small_files
from rowforge.sources.files import file_inventory, numbered_lines, pack_small_files, text_scan, text_scan_offsets
from rowforge.sources.sinks import dataset_append, dataset_copy, save


def write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_text_scan_numbers_lines_in_file_order(spark, scratch):
    write(scratch, "in/a.txt", b"a1\na2\na3\n")
    write(scratch, "in/b.txt", b"b1\nb2")
    got = sorted(tuple(r) for r in numbered_lines(text_scan(spark, scratch + "/in")).collect())
    assert [(os.path.basename(f), n, v) for f, n, v in got] == [("a.txt", 0, "a1"), ("a.txt", 1, "a2"), ("a.txt", 2, "a3"), ("b.txt", 0, "b1"), ("b.txt", 1, "b2")]


def test_line_numbers_across_splits_of_a_large_file(spark, scratch):
    write(scratch, "big/x.txt", "".join(f"line {i:06d}\n" for i in range(60000)).encode())
    write(scratch, "big/y.txt", b"only\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = text_scan(spark, scratch + "/big")
        assert lines.rdd.getNumPartitions() > 5
        got = {(os.path.basename(r["file"]), r["line_no"]): r["value"] for r in numbered_lines(lines).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 60001 and got[("y.txt", 0)] == "only"
    assert all(got[("x.txt", i)] == f"line {i:06d}" for i in range(60000))


def test_offsets_and_inventory_of_files_on_disk(spark, scratch):
    write(scratch, "t/a.txt", b"x,y\r\nz\rw\n\nlast")
    write(scratch, "t/empty.txt", b"")
    write(scratch, "t/sub/c.txt", b"deep\n")
    write(scratch, "t/_hidden", b"h\n")
    offs = [(r["offset"], r["value"]) for r in text_scan_offsets(spark, scratch + "/t/a.txt").orderBy("line").collect()]
    assert offs == [(0, "x,y"), (5, "z"), (7, "w"), (9, ""), (10, "last")]
    inv = {r["name"]: (r["length"], r["est_blocks"]) for r in file_inventory(spark, scratch + "/t").collect()}
    assert inv == {"a.txt": (14, 1), "empty.txt": (0, 0), "c.txt": (5, 1), "_hidden": (2, 1)}


def test_offsets_in_a_file_of_several_splits_find_each_line(spark, scratch):
    ends = [b"\n", b"\r\n", b"\r", b"\n\n"]
    data = b"".join(f"line {i} \u00e9".encode() + ends[i % 4] for i in range(20_000))
    write(scratch, "big/x.txt", data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(scratch + "/big").rdd.getNumPartitions() > 4
        rows = text_scan_offsets(spark, scratch + "/big").orderBy("line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = data.decode().replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]
    assert [r["value"] for r in rows] == want and [r["line"] for r in rows] == list(range(len(want)))
    assert all(data[r["offset"] : r["offset"] + r["length"]].decode() == r["value"] for r in rows)


def test_traffic_lines_are_found_again_by_phone(spark, scratch):
    line = "1\t13\ta\tb\tc\td\t1\t2\t3\t4"
    write(scratch, "log/a.log", f"bad\n{line}\r\n\n{line}".encode())
    got = traffic_file_index(spark, scratch + "/log", scratch + "/index").orderBy("offset").collect()
    assert [(r["phone"], r["offset"], r["length"]) for r in got] == [("13", 4, len(line)), ("13", 7 + len(line), len(line))]
    with pytest.raises(Exception, match="(?i)already exists"):
        traffic_file_index(spark, scratch + "/log", scratch + "/index")


def test_archives_hold_every_file_at_its_place(spark, scratch):
    contents = {f"/d{i % 2}/{'_' if i % 3 else ''}f{i:02d}": bytes([i]) * (i * 7 % 40) for i in range(40)} | {"/top": b"x" * 500}
    for name, data in contents.items():
        write(scratch, "t" + name, data)
    rows = archive_small_files(spark, scratch + "/t", scratch + "/out", target=100).collect()
    assert {r["path"] for r in rows} == set(contents)
    sizes = {}
    for r in rows:
        with open(f"{scratch}/out/archives{r['dir'].rstrip('/')}/{r['archive_no']}.bin", "rb") as file:
            data = file.read()
        assert data[r["offset"] : r["offset"] + r["length"]] == contents[r["path"]]
        sizes.setdefault(r["dir"], {})[r["archive_no"]] = len(data)
    for archives in sizes.values():  # all but the last of a folder are within one file of the target
        assert all(60 <= archives[n] <= 140 for n in sorted(archives)[:-1])
    with pytest.raises(FileExistsError):
        archive_small_files(spark, scratch + "/t", scratch + "/out", target=100)


def test_compaction_keeps_every_line_in_order(spark, scratch):
    for i in range(6):
        write(scratch, f"small/f{i}.txt", "".join(f"{i}-{j}\n" for j in range(i + 1)).encode() + (b"" if i % 2 else b"tail"))
    got = [r["value"] for r in compacted_lines(spark, scratch + "/small", scratch + "/big", n_files=3).orderBy("pos").collect()]
    want = []
    for i in range(6):
        want += [f"{i}-{j}" for j in range(i + 1)] + ([] if i % 2 else ["tail"])
    assert got == want
    assert len([f for f in os.listdir(scratch + "/big") if f.startswith("part-")]) <= 3


def test_copy_append_and_save_modes(spark, scratch):
    df = spark.createDataFrame([("f", 0, "a"), ("f", 1, "a")], "file string, line_no bigint, value string")
    copy_src = scratch + "/src"
    save(df, copy_src)
    copied = dataset_copy(spark, copy_src, scratch + "/copy.json", dst_format="json")
    assert sorted(copied.select("file", "line_no", "value").collect()) == sorted(df.collect())
    try:
        dataset_copy(spark, copy_src, scratch + "/copy.json", dst_format="json")
        raise AssertionError("a second copy into an existing target must fail")
    except Exception as err:
        assert "already exists" in str(err).lower()
    both = dataset_append(df, copy_src)
    assert both.count() == 4


def test_packing_keeps_every_file_byte_for_byte(spark, scratch):
    contents = {f"p/f{i}.bin": bytes([i]) * i + b"\r\nend" * (i % 2) for i in range(8)}
    contents["p/sub/empty.txt"] = b""
    for name, data in contents.items():
        write(scratch, name, data)
    packed = pack_small_files(spark, scratch + "/p", scratch + "/packed", n_files=3)
    got = {r["path"].split("/p/", 1)[1]: (r["length"], bytes(r["content"])) for r in packed.collect()}
    assert got == {name[2:]: (len(data), data) for name, data in contents.items()}


def test_text_lines_keep_null_fields_in_place(spark, scratch):
    from rowforge.sources.sinks import write_text

    df = spark.createDataFrame([("a", None, 3), (None, "b", None)], "x string, y string, z int")
    write_text(df, ["x", "y", "z"], scratch + "/t")
    assert sorted(r["value"] for r in spark.read.text(scratch + "/t").collect()) == ["\tb\t", "a\t\t3"]


def test_a_route_without_rows_gets_no_folder(spark, scratch):
    from rowforge.operators.routing import route_by_threshold
    from rowforge.sources.sinks import write_routed

    df = spark.createDataFrame([(v,) for v in (1, 15, -3)], "v int").withColumn("route", route_by_threshold("v"))
    write_routed(df, "route", scratch + "/routes")
    assert sorted(d for d in os.listdir(scratch + "/routes") if d.startswith("route=")) == ["route=0"]
