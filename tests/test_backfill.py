"""Backfilling a day from archived log files on disk.

The files are written by the test from the landed archive table (one file
per archived path, line order kept), so the file-based job can be checked
against the table-based one.
"""

import os
from collections import Counter, defaultdict

from adledger.plans.backfill import archive_charges, archive_quarantine, run_backfill_day
from adledger.sources.archive import drop_rotated_copies, read_log_files
from adledger.sources.landed import archive_table
from tests.conftest import data_root


def write_archive(spark, root, folder):
    files = defaultdict(list)
    for r in archive_table(spark, root).collect():
        files[r["path"]].append((r["line_no"], r["value"]))
    for path, lines in files.items():
        full = os.path.join(folder, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(v for _, v in sorted(lines)) + "\n")
    return files


def test_read_log_files_numbers_lines(spark, tmp_path):
    root = data_root("sf0.001")
    files = write_archive(spark, root, str(tmp_path))
    got = read_log_files(spark, str(tmp_path / "archive" / "*" / "*" / "*"), base=str(tmp_path))
    want = Counter((p, n, v) for p, lines in files.items() for n, v in lines)
    assert Counter((r["path"], r["line_no"], r["value"]) for r in got.collect()) == want


def test_rotated_copies_count_once(spark):
    lines = archive_table(spark, data_root("sf0.001"))
    kept = drop_rotated_copies(lines)
    rotated = lines.where(lines.path.endswith(".log.1")).count()
    assert rotated > 0
    assert kept.count() == lines.count() - rotated
    assert kept.where(kept.path.endswith(".log.1")).count() == 0


def test_backfill_day_writes_charge_lines(spark, tmp_path):
    root = data_root("sf0.001")
    write_archive(spark, root, str(tmp_path / "logs"))
    table = archive_table(spark, root)
    day = table.select("path").first()["path"].split("/")[1].split("=")[1]
    out = run_backfill_day(spark, str(tmp_path / "logs" / "archive"), day, str(tmp_path / "out"))
    lines = [r["value"] for r in spark.read.text(out["charges"]).collect()]
    want = archive_charges(table.where(table.path.contains(f"dt={day}/")))
    assert len(lines) == want.count() > 0
    assert all(len(x.split("\t")) == 22 and x.startswith("2\t") for x in lines)
    again = run_backfill_day(spark, str(tmp_path / "logs" / "archive"), day, str(tmp_path / "out"))
    assert spark.read.text(again["charges"]).count() == len(lines)  # a rerun replaces the day
    q = spark.read.parquet(out["quarantine"])
    assert q.count() == archive_quarantine(table.where(table.path.contains(f"dt={day}/"))).count()
