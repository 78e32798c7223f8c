"""Clustering and Z-ordering change files, never rows."""

from pyspark.sql import functions as F

from joinkeep.operators.layout import cluster_by_key, interleave_bits, zorder


def _files_read(df):
    return df.select(F.input_file_name()).distinct().count()


def test_cluster_by_key_gives_disjoint_file_ranges(spark, tmp_path):
    src = spark.range(0, 5000).select(F.shuffle(F.array(F.col("id"))).getItem(0).alias("id"),
                                      (F.col("id") % 7).alias("v"))
    src = src.unionByName(src.limit(10))  # repeated rows are kept
    path = str(tmp_path / "c")
    cluster_by_key(src, "id", 8).write.parquet(path)
    out = spark.read.parquet(path)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in src.collect())
    ranges = sorted((r[1], r[2]) for r in out.groupBy(F.input_file_name())
                    .agg(F.min("id"), F.max("id")).collect())
    assert len(ranges) == 8
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert _files_read(out.where(F.col("id").between(100, 300))) <= 2


def test_interleave_bits(spark):
    row = spark.range(1).select(interleave_bits(F.lit(0b11).cast("long"), F.lit(0b01).cast("long"),
                                                bits=2).alias("z")).first()
    assert row["z"] == 0b1011


def test_zorder_skips_files_on_both_columns(spark, tmp_path):
    base = spark.range(0, 4096).select((F.col("id") % 64).alias("a"),
                                       (F.col("id") / 64).cast("long").alias("b"))
    base = base.unionByName(spark.createDataFrame([(None, 3)], "a long, b long"))
    rnd = str(tmp_path / "r")
    zp = str(tmp_path / "z")
    base.orderBy(F.rand(7)).repartition(16).write.parquet(rnd)
    zorder(base, "a", "b", 16).write.parquet(zp)
    r, z = spark.read.parquet(rnd), spark.read.parquet(zp)
    assert z.count() == base.count() and z.where(F.col("a").isNull()).count() == 1
    for cond in (F.col("a") < 8, F.col("b") < 8):
        assert _files_read(z.where(cond)) < _files_read(r.where(cond)) / 2
