import datetime as dt
from pathlib import Path
from rowforge.operators.joins import keys_exist

FILES = {
    "/w/d/a.txt": b"x,y\r\nz\rw\n\nlast",
    "/w/d/b.txt": b"next\n",
    "/w/d/empty.txt": b"",
    "/w/d/_h": b"hidden\n",
    "/w/d/.d": b"dot\n",
    "/w/d/sub/c.txt": b"deep\n",
    "/w/u.txt": "中文\nx".encode(),
}


def tree(spark):
    rows = [(p, dt.datetime(2020, 1, 1), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")


def test_keys_exist_is_byte_exact(spark):
    wanted = spark.createDataFrame([("/w/u.txt",), ("/w/u.txt ",), ("/W/u.txt",), ("/w/u.txt",)], "path string")
    got = {r["path"]: r["found"] for r in keys_exist(wanted, tree(spark).select("path"), "path").collect()}
    assert got == {"/w/u.txt": True, "/w/u.txt ": False, "/W/u.txt": False}
