"""Hash keys and digests: fixed vectors and the printing rules."""

from __future__ import annotations

from pyspark.sql import types as T

from basketvault.functions.hashing import hash_columns, value_text


def digest(spark, schema, row):
    df = spark.createDataFrame([row], schema)
    return df.select(hash_columns(df, df.columns).alias("h")).first()["h"]


def test_vectors(spark):
    L, S, D = T.LongType(), T.StringType(), T.DoubleType()
    one = T.StructType([T.StructField("a", L)])
    assert digest(spark, one, (1,)) == "c4ca4238a0b923820dcc509a6f75849b"
    assert digest(spark, one, (None,)) == "ea01662a5bcbe94a3236d555bbcb3da3"
    two = T.StructType([T.StructField("a", L), T.StructField("b", L)])
    assert digest(spark, two, (1, 10)) == "a1b3cd5ba14764c9e8c3ceae0fddec62"
    order = T.StructType([T.StructField(n, t) for n, t in
                          (("e", S), ("n", L), ("d", L), ("h", L), ("g", D))])
    assert digest(spark, order, ("prior", 1, 0, 8, None)) == "91787f2aed0a82755f19a9f3b4d59094"
    assert digest(spark, order, ("prior", 2, 3, 10, 7.0)) == "35b6989cf994886d03e4a3f6b59cc2ab"


def test_whole_doubles_print_as_integers(spark):
    D = T.StructType([T.StructField("g", T.DoubleType())])
    L = T.StructType([T.StructField("g", T.LongType())])
    assert digest(spark, D, (7.0,)) == digest(spark, L, (7,))
    assert digest(spark, D, (1e7,)) == digest(spark, L, (10_000_000,))
    assert digest(spark, D, (7.5,)) != digest(spark, D, (7.0,))


def test_text_is_kept_exactly(spark):
    S = T.StructType([T.StructField("s", T.StringType())])
    assert len({digest(spark, S, (v,)) for v in ("Kale", "kale", "kale ", " kale")}) == 4
    # The unescaped scheme lets NULL and the literal text "^^" collide, on purpose.
    assert digest(spark, S, (None,)) == digest(spark, S, ("^^",))


def test_large_whole_doubles_print_without_exponent(spark):
    df = spark.createDataFrame([(1e15,), (-2.5e16,), (0.5,)], "x double")
    texts = [r[0] for r in df.select(value_text(df.x, T.DoubleType())).collect()]
    assert texts == ["1000000000000000", "-25000000000000000", "0.5"]
