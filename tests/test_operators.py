"""Operators checked on small rows built here, against brute-force Python/NumPy."""

from __future__ import annotations

import html.parser
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    bin_values, hhmm_to_hours, keyed_uniform, map_values, normal_quantile, python_tuple_repr, rate_per_hour,
    round_even,
)
from tablewright.operators import clean as C
from tablewright.operators import models as M
from tablewright.operators import profile as P
from tablewright.operators.ranking import exact_quantiles, global_rank, running_total
from tablewright.operators.sampling import exact_split, largest_remainder, sample_n, stratified_split


def test_keyed_uniform_known_value(spark):
    got = spark.range(1).select(keyed_uniform(42, "split", F.lit(7)).alias("u")).first()["u"]
    assert got == 3948244035 / 2 ** 32


def test_round_even_and_bins(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x") / 100, 2) * 100).collect()]
    assert got[3] is None
    ages = spark.createDataFrame([(16,), (17,), (24,), (74,), (120,), (None,)], "a int")
    bins = [r[0] for r in ages.select(bin_values(F.col("a"), [0, 17, 24, 34, 44, 54, 64, 74, 120])).collect()]
    assert bins == [0, 1, 2, 7, None, None]


def test_clock_speed_and_names(spark):
    df = spark.createDataFrame([(2400, 300.0, 60.0, 1), (5, 10.0, 0.0, 9), (None, None, 30.0, 7)],
                               "t int, d double, m double, w int")
    rows = df.select(hhmm_to_hours(F.col("t")), rate_per_hour(F.col("d"), F.col("m")),
                     map_values(F.col("w"), {1: "Monday", 7: "Sunday"})).collect()
    assert rows[0][0] == 24.0 and rows[0][1] == 300.0 and rows[0][2] == "Monday"
    assert rows[1][0] == 5 / 60 and rows[1][1] is None and rows[1][2] == "9"
    assert rows[2][0] is None and rows[2][2] == "Sunday"


def test_normal_quantile_accuracy(spark):
    from statistics import NormalDist

    ps = [1e-6, 0.001, 0.02, 0.2, 0.5, 0.77, 0.98, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert abs(z - NormalDist().inv_cdf(p)) < 1e-7 * max(1.0, abs(z))


def test_tuple_repr_like_python(spark):
    # Tokens made up for the test, including quotes, a tab and a backslash.
    words = ["the", "", "it's", 'say "hi"', "a\tb", "back\\slash", "both'\""]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "w string, n long")
    got = [r[0] for r in df.select(python_tuple_repr(F.col("w"), F.col("n"))).collect()]
    assert got == [str((w, i)) for i, w in enumerate(words)]


@pytest.mark.parametrize("parts", [1, 7])
def test_quantiles_and_ranks_match_numpy(spark, parts):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=3000) * 5, 1)
    grp = rng.integers(0, 3, size=3000)
    pdf = pd.DataFrame({"g": grp.astype(str), "v": vals, "id": np.arange(3000)})
    df = spark.createDataFrame(pdf).repartition(parts)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("_c"))
    for _, part in running_total(counts, ["v"], "_c", ["g"], "cum").toPandas().groupby("g"):
        part = part.sort_values("v")
        assert list(part["cum"]) == list(part["_c"].cumsum())
    got = exact_quantiles(df, "v", probs, ["g"]).toPandas()
    for g, part in pdf.groupby("g"):
        for p in probs:
            want = np.quantile(part["v"], p)
            have = got[(got.g == g) & (got.prob == p)]["quantile"].iloc[0]
            assert abs(have - want) < 1e-9
    ranked = global_rank(df, ["v", "id"], by=["g"]).toPandas()
    for g, part in ranked.groupby("g"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        assert list(part.sort_values("rank")["v"]) == sorted(part["v"])


def test_modes_skip_missing_and_prefer_smallest(spark):
    df = spark.createDataFrame([(2,), (2,), (1,), (1,), (None,), (None,), (None,)], "x int")
    assert C.mode_values(df, ["x"]) == {"x": 1}


def test_skewness_bias_corrected(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    row = P.column_stats(df, ["x"]).first()
    assert abs(row["skew"] - 1.697) < 1e-3
    const = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    assert P.column_stats(const, ["x"]).first()["skew"] is None


def test_repairs_on_odd_rows(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (2, 9, float("nan")), (3, None, 1.0), (4, 1, 100.0), (5, 1, 3.0)],
                               "id int, flag int, x double")
    out = C.repair_domain(df, {"flag": [0, 1]}).orderBy("id").collect()
    assert [r["flag"] for r in out] == [0, 1, 1, 1, 1]
    rng = C.repair_range(df, "x", 0.0, 10.0, basis="inside").orderBy("id").collect()
    assert [r["x"] for r in rng] == [5.0, 3.0, 1.0, 3.0, 3.0]
    allm = C.repair_range(df, "x", 0.0, 10.0, basis="all").orderBy("id").collect()
    assert allm[1]["x"] == pytest.approx((5 + 1 + 100 + 3) / 4)
    clipped = C.clip(df, {"x": (0.0, 4.0)}).orderBy("id").collect()
    assert [r["x"] for r in clipped][2:] == [1.0, 4.0, 3.0]


def test_zscore_sequential_and_constant_column(spark):
    rows = [(float(i), 1.0) for i in range(20)] + [(1000.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    out = C.filter_zscore(df, ["a", "b"]).collect()
    assert len(out) == 20


def test_dedupe_first_keeps_null_group(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 1, 2), (None, 5, 3), (None, 4, 4)], "k string, o int, v int")
    out = {r["k"]: r["v"] for r in C.dedupe_first(df, ["k"], [F.col("o")]).collect()}
    assert out == {"a": 2, None: 4}


def test_largest_remainder():
    assert largest_remainder({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert sum(largest_remainder({0: 7, 1: 3, 2: 1}, 5).values()) == 5


def test_splits_are_exact_and_stable(spark):
    df = spark.range(1003).withColumn("y", (F.col("id") % 3 == 0).cast("int"))
    a = exact_split(df, 0.2, F.col("id"), 42).where("split = 'test'").count()
    assert a == math.ceil(1003 * 0.2)
    s1 = stratified_split(df, "y", 0.1, F.col("id")).where("split = 'test'").select("id").collect()
    s2 = stratified_split(df.repartition(5), "y", 0.1, F.col("id")).where("split = 'test'").select("id").collect()
    assert sorted(r[0] for r in s1) == sorted(r[0] for r in s2)
    assert len(s1) == math.ceil(1003 * 0.1)
    n = sample_n(df, 100, F.col("id"), 1).count()
    assert n == 100


def test_classification_report_known_matrix(spark):
    rows = [(0, 0)] * 22 + [(0, 1)] * 12 + [(1, 0)] * 8 + [(1, 1)] * 30
    pred = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r["label"]: r for r in M.classification_report(pred, [0, 1]).collect()}
    assert rep["1"]["precision"] == pytest.approx(30 / 42)
    assert rep["1"]["recall"] == pytest.approx(30 / 38)
    assert rep["1"]["accuracy"] == pytest.approx(52 / 72)
    assert rep["weighted avg"]["support"] == 72


def test_exact_auc_matches_pairs(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.normal(size=300), 1)
    y = (rng.random(300) < 0.4).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"s": s, "y": y}))
    got = M.roc_auc_exact(df, "s", "y").first()["auc"]
    pos, neg = s[y == 1], s[y == 0]
    want = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert got == pytest.approx(want)


def test_frequency_encoder_sends_null_and_unseen_to_zero(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), (None,)], "c string")
    test = spark.createDataFrame([("a",), ("zzz",), (None,), ("b",)], "c string")
    model = M.FrequencyEncoder(inputCols=["c"], outputCols=["i"]).fit(train)
    got = [r["i"] for r in model.transform(test).collect()]
    assert got == [1.0, 0.0, 0.0, 0.0]


def test_word_count_like_python(spark):
    # Lines made up for the test: blank, doubled spaces, a tab and punctuation.
    lines = ["The cat  sat", "", "the\tcat", "cat, the The", " "]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["word"]: r["n"] for r in P.word_count(df, "value", 1).collect()}
    want: dict[str, int] = {}
    for line in lines:
        for w in line.replace("\n", " ").split(" "):
            want[w] = want.get(w, 0) + 1
    assert got == want


class _Items(html.parser.HTMLParser):
    def __init__(self):
        super().__init__()
        self.lists, self.in_list, self.cur, self.skip = [], False, None, False

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.skip = True
        if self.skip:
            return
        cls = dict(attrs).get("class") or ""
        if tag == "ul" and "block-list" in cls.split():
            self.in_list = True
            self.lists.append([])
        elif tag == "li" and self.in_list:
            self.lists[-1].append("")

    def handle_endtag(self, tag):
        if tag == "script":
            self.skip = False
        elif tag == "ul":
            self.in_list = False

    def handle_data(self, data):
        if self.in_list and not self.skip and self.lists and self.lists[-1]:
            self.lists[-1][-1] += data


def _lowess_brute(x, y, frac, iters, grid):
    n = len(x)
    k = int(math.ceil(frac * n))

    def fit_at(g, rw):
        d = np.abs(x - g)
        h = np.sort(d)[k - 1]
        u = d / h if h > 0 else np.where(d == 0, 0.0, 2.0)
        w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0) * rw
        sw = w.sum()
        mx, my = (w * x).sum() / sw, (w * y).sum() / sw
        var = (w * x * x).sum() / sw - mx * mx
        cov = (w * x * y).sum() / sw - mx * my
        slope = cov / var if var > 1e-12 * (abs(mx) + 1) ** 2 else 0.0
        return my + slope * (g - mx)

    rw = np.ones(n)
    for _ in range(iters):
        fitted = np.array([fit_at(v, rw) for v in x])
        r = y - fitted
        med = np.median(np.abs(r))
        z = r / (6 * med)
        rw = np.where(np.abs(z) < 1, (1 - z * z) ** 2, 0.0)
    gx = [x.min() + (x.max() - x.min()) * g / (grid - 1) for g in range(grid)]
    return np.array([fit_at(g, rw) for g in gx])


def test_lowess_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.uniform(0, 50, 400))
    y = 0.5 * x + rng.normal(size=400) * 3 + np.where(rng.random(400) < 0.05, 40, 0)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    got = P.lowess(df, "x", "y", 2 / 3, 3, 12).orderBy("grid").toPandas()
    want = _lowess_brute(x, y, 2 / 3, 3, 12)
    assert np.allclose(got["y_smooth"].to_numpy(), want, rtol=1e-6, atol=1e-6)


def test_lowess_beyond_the_broadcast_limit(spark, monkeypatch):
    rng = np.random.default_rng(12)
    x, y = np.round(rng.uniform(0, 30, 200)), np.round(rng.normal(size=200) * 4)
    monkeypatch.setattr(P, "BROADCAST_X", 5)
    got = P.lowess(spark.createDataFrame(pd.DataFrame({"x": x, "y": y})), "x", "y", 0.5, 2, 6).orderBy("grid").toPandas()
    assert np.allclose(got["y_smooth"].to_numpy(), _lowess_brute(x, y, 0.5, 2, 6), rtol=1e-6, atol=1e-6)


def test_qq_ranks_with_one_value_in_most_rows(spark):
    """25,000 of 27,000 rows hold one value, so its ranks come in several runs."""
    values = spark.range(27_000).select(F.when(F.col("id") < 25_000, 7.0).otherwise(F.col("id") % 15).cast("double").alias("v"))
    got = P.qq_points(values, "v").orderBy("i").toPandas()
    assert list(got["i"]) == list(range(1, 27_001))
    assert list(got["ordered"]) == sorted([7.0] * 25_000 + [float(k % 15) for k in range(25_000, 27_000)])
    assert got["theoretical"].is_monotonic_increasing


def test_noise_trials_statistics(spark):
    df = spark.range(4000).withColumn("a", F.lit(0.0))
    noisy = M.noise_trials(df, ["a"], 1.2, 2, F.col("id"), 7).toPandas()
    assert abs(noisy["a"].mean()) < 4 * 1.2 / math.sqrt(len(noisy))
    assert abs(noisy["a"].std() - 1.2) < 0.05 * 1.2


def test_headerless_export_round_trip(spark, tmp_path):
    from tablewright.plans import census

    # Rows made up for the test: padded strings, a '?' marker, NULLs and a fraction.
    rows = [(39, " State-gov", 77516.0, " Bachelors", 13.0, " Never-married", " Adm-clerical", " Not-in-family",
             " White", " Male", 2174.0, 0.0, 40.0, " United-States", " <=50K"),
            (50, " ?", 83311.0, None, 13.0, " Divorced ", None, " Husband", " White", " Male", 0.0, 0.0, 13.5,
             " ?", " >50K.")]
    df = spark.createDataFrame(rows, census.CENSUS_SCHEMA)
    path = str(tmp_path / "export")
    (df.write.option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = census.read_export(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    prepared = census.prepare(back).collect()
    assert len(prepared) == 1 and prepared[0]["workclass"] == "State-gov"
    assert prepared[0]["age_x_fnlwgt"] == 39 * 77516


def test_clean_and_profile_side_tables(spark, tables_odd, tmp_path):
    from tablewright.plans import clinical

    out = str(tmp_path / "profile")
    cleaned = clinical.clean_and_profile(spark, tables_odd, out).toPandas()
    boxes = spark.read.parquet(f"{out}/box_stats").toPandas().set_index("column_name")
    hist = spark.read.parquet(f"{out}/histograms").toPandas()
    qq = spark.read.parquet(f"{out}/qq_points").toPandas()
    summary = spark.read.parquet(f"{out}/summary").toPandas().set_index("column_name")
    for c in ("chol", "age", "oldpeak"):
        v = cleaned[c].dropna().to_numpy(dtype=float)
        p25, p50, p75 = np.quantile(v, [0.25, 0.5, 0.75])
        iqr = p75 - p25
        assert boxes.loc[c, "p50"] == pytest.approx(p50)
        assert boxes.loc[c, "outliers"] == int(((v < p25 - 1.5 * iqr) | (v > p75 + 1.5 * iqr)).sum())
        assert boxes.loc[c, "upper_whisker"] == pytest.approx(v[v <= p75 + 1.5 * iqr].max())
        assert hist[hist.column_name == c]["n"].sum() == len(v)
        assert len(qq[qq.column_name == c]) == len(v)
        assert summary.loc[c, "count"] == len(v)
        assert summary.loc[c, "std"] == pytest.approx(np.std(v, ddof=1))


def test_listing_folder_with_a_format_absent(spark, tmp_path):
    from tablewright.plans import cars
    from tablewright.sources.files import write_csv, write_json_lines

    # Listings made up for the test: digit-string models, a trailing space, a NULL model.
    rows = [("800", 2010, 1.005, "Petrol", "csv", "b.csv", 2), ("0800", 2011, 2.675, "petrol ", "csv", "b.csv", 1),
            ("Swift ", 2015, -3.5, "Diesel", "json", "a.json", 1), ("800", 2009, 9.0, "CNG", "json", "a.json", 2),
            (None, 2001, None, None, "csv", "a.csv", 5), (None, 2002, 4.0, None, "json", "c.json", 1)]
    df = spark.createDataFrame(rows, cars.LISTING_SCHEMA)
    src = str(tmp_path / "src")
    write_csv(df.where("src_format = 'csv'"), f"{src}/csv")
    write_json_lines(df.where("src_format = 'json'"), f"{src}/json")
    got = {r.car_model: r for r in cars.ingest_listings(spark, src, str(tmp_path / "staged")).collect()}
    assert set(got) == {"800", "0800", "Swift ", None}
    assert got["800"].src_file == "b.csv" and got["800"].price == 1.0
    assert got["0800"].price == 2.68 and got["0800"].fuel == "petrol "
    assert got["Swift "].price == -3.5
    assert got[None].src_file == "a.csv" and got[None].price is None


def test_band_rate_rejects_overlaps(spark):
    with pytest.raises(ValueError):
        C.band_rate(F.col("age"), [(18, 24, 0.1), (24, 30, 0.2)])
    df = spark.createDataFrame([(17,), (18,), (24,), (25,), (99,), (None,)], "age int")
    got = [r[0] for r in df.select(C.band_rate(F.col("age"), [(18, 24, 0.1), (25, None, 0.2)])).collect()]
    assert got == [None, 0.1, 0.1, 0.2, 0.2, None]


def test_read_lines_and_count(spark, tmp_path):
    from tablewright.sources.files import read_lines

    # Text made up for the test, with a blank line and repeated words.
    (tmp_path / "a.txt").write_text("the cat\n\nthe  dog\n")
    (tmp_path / "b.txt").write_text("The cat\n")
    lines = read_lines(spark, str(tmp_path))
    assert set(r.file_name for r in lines.collect()) == {"a.txt", "b.txt"}
    got = {r.word: r.n for r in P.word_count(lines, "value", 1).collect()}
    assert got == {"the": 2, "cat": 2, "": 2, "dog": 1, "The": 1}
