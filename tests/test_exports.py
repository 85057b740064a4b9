import os
import time

import pytest

from keycount.plans import exports
from keycount.sources import csv_io
from keycount.streaming import contacts as stream_contacts

# Made-up address rows: kept, other provider, invalid, null and a repeat.
ROWS = [
    ("ann", "ann@outlook.com", "2"),
    ("ann", "ann@outlook.com", "2"),
    ("bob", "bob@example.org", "2"),
    ("cy", "cy@hotmail.com.", "2"),
    ("dee", None, "2"),
    ("eve", "eve@notmicrosoft.com.example", ""),
]


def contacts(spark):
    return spark.createDataFrame(ROWS, "col1 string, col2 string, col3 string")


def test_validate_export_counts_in_the_writing_pass(spark, scratch):
    src = os.path.join(scratch, "in")
    csv_io.write_csv(contacts(spark), src)
    out = os.path.join(scratch, "out")
    kept, count = exports.validate_export(spark, src, out)
    back = csv_io.read_csv_positional(spark, out, ["col1", "col2", "col3"])
    assert count == back.count() == 3
    assert sorted(map(tuple, back.collect())) == sorted(
        [("ann", "ann@outlook.com", "2")] * 2 + [("eve", "eve@notmicrosoft.com.example", "")]
    )
    with pytest.raises(FileExistsError):
        exports.validate_export(spark, src, out)
    assert back.count() == 3


def test_quarantine_split_writes_both_folders(spark, scratch):
    split = os.path.join(scratch, "split")
    labeled, counts, folders = exports.quarantine_split(contacts(spark), split)
    assert counts == {"kept": 3, "other": 1, "invalid": 2}
    assert spark.read.parquet(folders["output"]).count() == 3
    quarantined = spark.read.parquet(folders["quarantine"])
    assert sorted(r["col1"] for r in quarantined.collect()) == ["cy", "dee"]
    assert labeled.count() == len(ROWS)


def test_stream_filter_restarts_without_loss_or_repeats(spark, scratch):
    df = contacts(spark)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    work = os.path.join(scratch, "work")
    now = time.time() - 100

    def drop_file(i, frame):
        staging = os.path.join(scratch, f"staging-{i}")
        csv_io.write_csv(frame.coalesce(1), staging)
        part = [p for p in os.listdir(staging) if p.endswith(".csv")][0]
        target = os.path.join(src, f"chunk-{i}.csv")
        os.link(os.path.join(staging, part), target)
        os.utime(target, (now + i, now + i))

    drop_file(0, df.limit(3))
    first, counts1 = stream_contacts.email_filter(spark, src, work)
    assert first.count() == 2 and counts1 == [2]
    drop_file(1, df.exceptAll(df.limit(3)))
    final, counts2 = stream_contacts.email_filter(spark, src, work)
    assert final.count() == 3 and counts2 == [1]
