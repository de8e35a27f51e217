import hashlib

import xxhash

from shredline.functions.hashing import compat_hash, row_hash, row_text


def brute_text(row, cols):
    parts = []
    for c in sorted(cols):
        v = row[c]
        if v is None:
            parts.append("N")
            continue
        t = ("true" if v else "false") if isinstance(v, bool) else str(v)
        parts.append(f"V{len(t.encode())}:{t}")
    return "".join(parts)


def brute_compat(row, cols):
    out = []
    for c in sorted(cols):
        v = row[c]
        out.append("" if v is None else str(v))
    return "|".join(out)


ROWS = [
    ("a", 1, True, "x|y"),
    ("b", None, False, ""),
    ("c", 2, None, None),
    ("d", -5, True, "Zülé"),
]


def test_row_hash_matches_brute_force_and_separates_null_from_empty(spark):
    df = spark.createDataFrame(ROWS, "id string, n bigint, flag boolean, s string")
    cols = ["id", "n", "flag", "s"]
    got = {r.id: (r.t, r.h) for r in df.select("id", row_text(df, cols).alias("t"), row_hash(df, cols).alias("h")).collect()}
    for r in ROWS:
        d = dict(zip(cols, r))
        text = brute_text(d, cols)
        assert got[r[0]] == (text, hashlib.md5(text.encode()).hexdigest())
    assert got["b"][1] != got["c"][1]


def test_compat_hash_is_xxh128_of_pipe_text(spark):
    df = spark.createDataFrame(ROWS, "id string, n bigint, flag boolean, s string")
    cols = ["id", "n", "flag", "s"]
    got = {r.id: r.h for r in df.select("id", compat_hash(df, cols).alias("h")).collect()}
    for r in ROWS:
        d = dict(zip(cols, r))
        assert got[r[0]] == xxhash.xxh3_128_hexdigest(brute_compat(d, cols).encode())
