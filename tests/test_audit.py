from shredline.operators.audit import duplicate_keys, grain_passes, grain_stats, sql_audit


def test_grain_single_and_composite(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "c")], "k long, r string")
    single = grain_stats(df, ["k"]).first()
    assert (single.row_count, single.null_keys, single.passed) == (4, 1, False)
    comp = grain_stats(df.where("k is not null"), ["k", "r"]).first()
    assert (comp.row_count, comp.distinct_keys, comp.passed) == (3, 3, True)
    assert grain_passes(df.where("k = 2"), ["k"])
    assert not grain_passes(df, ["k"])


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "k long")
    assert grain_passes(df, ["k"])


def test_composite_null_counts_as_a_value(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "a long, b string")
    st = grain_stats(df, ["a", "b"]).first()
    assert (st.row_count, st.distinct_keys, st.passed) == (3, 2, False)


def test_duplicate_keys_limit_and_order(spark):
    rows = [(1, "a")] * 3 + [(2, "b")] * 2 + [(0, "z")] * 2 + [(3, "c")]
    df = spark.createDataFrame(rows, "p long, n string")
    got = [tuple(r) for r in duplicate_keys(df, ["p", "n"], limit=2).collect()]
    assert got == [(1, "a", 3), (0, "z", 2)]


def test_sql_audit_zero_false_null_and_no_row(spark):
    spark.createDataFrame([(1,), (2,)], "x long").createOrReplaceTempView("stage_t")
    q = "SELECT COUNT(*) AS n, SUM(x) - 3 AS zero, MIN(x) > 5 AS f, CAST(NULL AS INT) AS nul FROM {table}"
    got = {r.audit_name: (r.value, r.passed) for r in sql_audit(spark, "t", q).collect()}
    assert got == {"n": ("2", True), "zero": ("0", False), "f": ("false", False), "nul": (None, True)}
    none = {r.audit_name: (r.value, r.passed) for r in
            sql_audit(spark, "t", "SELECT x AS v FROM {table} WHERE x > 10").collect()}
    assert none == {"v": (None, False)}
    spark.catalog.dropTempView("stage_t")
