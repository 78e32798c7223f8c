"""The int rule for text tags and batch conformance."""

from pyspark.sql import functions as F

from joinkeep.functions.tags import int_tag, is_int_tag
from joinkeep.operators.batches import conform, quarantined_rows, validation_report
from joinkeep.schemas import SIDE1, SIDE1_BATCHES

# Made-up tag texts for the test, including deliberately malformed ones.
CASES = [
    (" 12", 12), ("12 ", 12), ("+7", 7), ("-0", 0), ("-2147483648", -2147483648),
    ("2147483647", 2147483647), ("2147483648", None), ("\t5", None), ("５", None),
    ("4l", None), ("", None), (" ", None), ("1 2", None), ("0x1", None), (None, None),
    ("000000000000000000000042", 42),
]


def test_int_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [(r["s"], r["v"], r["ok"]) for r in
           df.select("s", int_tag("s").alias("v"), is_int_tag("s").alias("ok")).collect()]
    assert [(s, v) for s, v, _ in got] == CASES
    assert [ok for _, _, ok in got] == [v is not None for _, v in CASES]


def _batches(spark, rows):
    return spark.createDataFrame(rows, SIDE1_BATCHES)


def test_conform_flags_bad_rows(spark):
    rows = [(2, 1, "1", " 2", "a", None), (2, None, "1", "2", "b", "x"),
            (3, 5, "1", "3x", "c", None)]
    out = conform(_batches(spark, rows), SIDE1).orderBy("batch_no", F.col("id").asc_nulls_first())
    got = [(r["batch_no"], r["id"], r["table1"], r["batch1"], r["ok"]) for r in out.collect()]
    assert got == [(2, None, 1, 2, False), (2, 1, 1, 2, True), (3, 5, 1, None, False)]


def test_validation_and_quarantine(spark):
    # Made-up batches for the test; batches 3 and 4 are broken on purpose.
    rows = [
        (2, 1, "1", "2", "u", None), (2, 2, "1", "2", "u", None),          # clean
        (3, 1, "1", "3", "u", None), (3, 1, "1", "3", "u", None),          # exact repeat
        (4, None, "1", "4", "u", None), (4, 9, "1", "x", "u", None),       # null id, bad tag
        (5, 7, " 1", "5 ", None, "note"),                                 # spaces are fine
    ]
    b = _batches(spark, rows)
    rep = {r["batch_no"]: r.asDict() for r in validation_report(b, SIDE1).collect()}
    assert rep[2]["status"] == "applied" and rep[5]["status"] == "applied"
    assert (rep[3]["repeated_ids"], rep[3]["status"]) == (1, "rejected")
    assert (rep[4]["null_ids"], rep[4]["bad_tags"], rep[4]["rows"]) == (1, 1, 2)
    q = quarantined_rows(b, validation_report(b, SIDE1)).collect()
    assert sorted(r["batch_no"] for r in q) == [3, 3, 4, 4]
    assert {tuple(r["reasons"]) for r in q if r["batch_no"] == 4} == {("bad_tag", "null_id")}
    assert {tuple(r["reasons"]) for r in q if r["batch_no"] == 3} == {("repeated_id",)}
