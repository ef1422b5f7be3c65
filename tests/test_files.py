"""Files of named storages: listings for a user, and loads of delivered files."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirrorlake import jobs
from mirrorlake.sources import files, loads
from table_rows import rows_of, table

AT = dt(2024, 1, 1)


def test_files_of_a_user(spark):
    reg = lambda seq, name, root, groups: (seq, name, "key", root, groups, {}, "s", "k", AT)
    regs = table(spark, "storage_registrations", [reg(1, "a", "s3://a", "g1, g2"), reg(2, "b", "s3://b/", "g2"), reg(3, "c", "s3://c", "g3")])
    members = table(spark, "memberships", [("u", " g2 "), ("v", "g3"), ("u", "g2")])
    row = lambda name, path, size, at=AT: (name, path, size, at, size is None)
    listed = table(spark, "file_inventory", [
        row("a", "x/", None), row("a", "x/.hidden", 0), row("a", "f", 1), row("a", "f", 9, dt(2024, 1, 2)), row("a", "f", 3, dt(2024, 1, 2)),
        row("a", "g", None), row("a", "g", 2), row("b", "é f", 5), row("b", "é f", 5), row("c", "no", 1), row("d", "no", 1)])
    read = lambda *who: files.user_file_list(listed, regs, members, *who)
    assert rows_of(read("u"), "path", "size_bytes", "is_dir", "url") == [
        ("f", 9, False, "s3://a/f"), ("g", 2, False, "s3://a/g"), ("x/", None, True, "s3://a/x/"), ("x/.hidden", 0, False, "s3://a/x/.hidden"),
        ("é f", 5, False, "s3://b/é f")]
    assert rows_of(read("u", "b"), "path") == [("é f",)]
    assert read("nobody").count() == 0
    for name in ("c", "unknown"):
        with pytest.raises(files.StorageRefused):
            read("u", name)


def test_each_delivered_file_is_loaded_once(spark, scratch):
    schema = spark.createDataFrame([], "id long, name string, price double, at timestamp_ntz").schema
    at = dt(2024, 1, 1, 2, 3, 4, 567890)
    good = [(1, None, None, at), (2, "", 1.5, None), (3, ' "q", é\r\n\n x ', -0.1, dt(2024, 1, 1)), (None, None, None, None)]
    text = lambda rows: spark.createDataFrame([(i, n, str(p) if p is not None else None, t) for i, n, p, t in rows],
                                              "id long, name string, price string, at timestamp_ntz")
    target, folder = f"{scratch}/table", f"{scratch}/storage"
    load = lambda: loads.load_new_files(spark, folder, "csv", schema, target)
    files.write(text(good[:2] + [(4, "bad", "n/a", at)]).coalesce(1), folder, "one", "csv")
    assert load() == 1 and load() == 0
    files.write(text(good[2:]).coalesce(1), folder, "deep/er/two", "csv")
    with open(f"{folder}/deep/_ignored.csv", "w") as out:
        out.write("id,name,price,at\n9,x,1,\n")
    open(f"{folder}/deep/empty.csv", "w").close()
    assert load() == 1 and load() == 0
    assert sorted(map(tuple, loads.loaded_rows(spark, target, schema).collect()), key=str) == sorted(good, key=str)
    (bad,) = loads.quarantined_rows(spark, target).collect()
    assert bad[loads.UNREADABLE].startswith("4,bad,n/a") and "/one/part-" in bad[loads.FILE] and bad.id == 4


def test_a_failed_load_is_taken_again(spark, scratch):
    schema = spark.range(1).schema
    files.write(spark.range(3), f"{scratch}/storage", "one", "csv")
    from mirrorlake.sources import lake

    lake.write_version_at(spark.createDataFrame([("lost",)], "path string"), f"{scratch}/table/files", 1)  # its rows were never written
    assert loads.load_new_files(spark, f"{scratch}/storage", "csv", schema, f"{scratch}/table") > 0
    assert loads.loaded_rows(spark, f"{scratch}/table", schema).count() == 3


def test_grants_are_appended_once(spark, smallest_dir, scratch):
    found = jobs.storage_register(spark, smallest_dir, f"{scratch}/grants")
    assert rows_of(jobs.storage_register(spark, smallest_dir, f"{scratch}/grants")) == rows_of(found)
    assert spark.read.parquet(f"{scratch}/grants/*").count() == found.count() > 0
    assert found.where(F.col("group_name") == "").count() == 0
