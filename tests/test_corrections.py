"""Laws of the correcting reports, and reruns of the jobs that write them."""

import os

from adledger.plans import backfill, charging, corrections, inputs, spend
from adledger.schema import SEARCH_COLUMNS
from tests.compare import spark_rows
from tests.conftest import data_root


def total_spend(df):
    return sum(r["spend"] for r in spend.spend_by(df, "tid").collect())


def test_corrections_add_up_to_the_difference_of_the_rules(spark, tmp_path):
    root = data_root("sf0.001")
    paths = corrections.write_billing_corrections(spark, root, str(tmp_path))
    again = corrections.write_billing_corrections(spark, root, str(tmp_path))
    assert paths == again
    written = spark.read.parquet(paths["corrections"])
    assert written.count() == written.select(*SEARCH_COLUMNS).distinct().count() > 0
    amounts = sum(r["amount"] for r in written.collect())
    difference = total_spend(charging.event_charges(spark, root)) - total_spend(charging.micro_charges(spark, root))
    assert abs(amounts - difference) < 1e-6
    lines = spark.read.text(paths["lines"]).collect()
    assert len(lines) == written.where("billed = 0 and due = 1").count() > 0
    assert all(len(r["value"].split("\t")) == 22 for r in lines)


def test_later_deadlines_never_lose_charges(spark):
    root = data_root("sf0.001")
    rows = {r["deadline_s"]: r["charges"] for r in corrections.charges_by_deadline(spark, root).collect()}
    counts = [rows[d] for d in corrections.DEADLINES_S]
    assert counts == sorted(counts)
    assert rows[20] == charging.charges_event_time(spark, root).count()


def test_deadlines_without_charges_are_listed(spark, tmp_path):
    root = data_root("sf0.001")
    for name in ("search_topic", "expose_topic"):
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = corrections.charges_by_deadline(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rows) == [(d, 0, 0.0) for d in corrections.DEADLINES_S]


def test_recovered_charges_are_new_and_reruns_replace_them(spark, tmp_path):
    root = data_root("sf0.01")
    paths = corrections.write_recovered_charges(spark, root, str(tmp_path))
    first = spark_rows(spark.read.parquet(paths["charges"]))
    corrections.write_recovered_charges(spark, root, str(tmp_path))
    assert spark_rows(spark.read.parquet(paths["charges"])) == first and first[1]
    charged = charging.charges_event_time(spark, root)
    assert spark.read.parquet(paths["charges"]).join(charged, list(SEARCH_COLUMNS), "left_semi").count() == 0
    searches, exposures, _ = corrections.repaired_records(spark, root)
    left = spark.read.parquet(paths["quarantine"])
    assert left.where("reason is null").count() == 0
    assert searches.count() + exposures.count() + left.count() == inputs.quarantined(spark, root).count()


def test_numbers_are_repaired_only_if_badly_written(spark):
    # Made-up field texts.
    texts = {" 300": "300", "300.0": "300", "300\r": "300", " -7.00 \r": "-7", "300.5": "300.5", "N/A": "N/A", "": "", "300. 0": "300. 0"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["fixed"] for r in df.select("t", corrections.repaired_integer(df["t"]).alias("fixed")).collect()} == texts


def test_one_day_rebuilt_alone_equals_the_full_history(spark, tmp_path):
    root = data_root("sf0.001")
    paths = backfill.write_charge_history(spark, root, str(tmp_path))
    full = spark_rows(spark.read.parquet(paths["charges"]))
    days = sorted({r["day"] for r in spark.read.parquet(paths["charges"]).select("day").distinct().collect()})
    assert len(days) >= 2
    for day in days:
        backfill.write_charge_history(spark, root, str(tmp_path), day=day)
    assert spark_rows(spark.read.parquet(paths["charges"])) == full
