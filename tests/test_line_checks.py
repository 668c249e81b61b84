from bidframe.plans.examples import training_folder_report
from bidframe.sources.checks import checked_lines, folder_report


def test_every_reason(spark):
    lines = [
        ("tumor", "1,5,5,5,5,5,5,5,5,5", "kept", 1.0, 9), ("tumor", " 1,5,5 ", "short", None, None), ("tumor", "1,5,5,5,5,5,5,5,5,5,5", "bad", None, None),
        ("tumor", "1,5,5,5,5,5,5,5,5,1d", "bad", None, None), ("tumor", "1,5,5,5,5,5,5,5,NaN,5", "bad", None, None),
        ("housing", "-4.5,1 2e3  .5", "kept", -4.5, 3), ("housing", "1 2 3 4", "bad", None, None), ("housing", "1,2,3 4", "bad", None, None),
        ("stream_points", "(1.5,[1, 2,3,4])", "kept", 1.5, 4), ("stream_points", "1.5,1,2,3,4", "bad", None, None), ("stream_points", "(1,[1,2,3])", "bad", None, None),
        ("credit", " ".join(["3"] * 24) + "  2", "kept", 2.0, 24), ("exam_pairs", "1,2,0", "kept", 0.0, 2), ("exam_pairs", "1,,0", "bad", None, None),
        ("digits", ",".join(["1"] * 21), "kept", 1.0, 20), ("shapes", "1 2 3  4 5 6 7 8", "kept", None, 8), ("shapes", "1 2", "bad", None, None),
        ("svm_regress", "-2 1:0.5 7:-1e-3", "kept", -2.0, 2), ("svm_regress", "2", "kept", 2.0, 0), ("svm_regress", "2 0:1", "bad", None, None),
        ("svm_click", "1 3:Infinity", "bad", None, None), ("click_ids", "1 0:1 0:1 9:1", "kept", 1.0, 3), ("click_ids", "1 x:1", "bad", None, None),
        ("click_ids", "# note", "comment", None, None), ("click_ids", "  ", "blank", None, None), ("click_ids", None, "blank", None, None), ("other", "1", "bad", None, None),
    ]
    table = spark.createDataFrame([(d, t) for d, t, *_ in lines], "dataset string, line string")
    checked = checked_lines(table)
    assert [tuple(r) for r in checked.collect()] == lines
    report = {r["dataset"]: tuple(r)[1:] for r in folder_report(checked).collect()}
    assert report["click_ids"] == (5, 2, 1, 0, 1, 1, 3, 1.0, 1.0, 1) and report["tumor"] == (5, 0, 0, 1, 3, 1, 9, 1.0, 1.0, 1)
    assert report["shapes"] == (2, 0, 0, 0, 1, 1, 8, None, None, None) and report["other"][6:] == (None,) * 4
    assert report["svm_regress"] == (3, 0, 0, 0, 1, 2, 2, -2.0, 2.0, 1)


def test_the_report_counts_every_line(spark, sf001, duck):
    found = {r["dataset"]: (r["lines"], r["blank"] + r["comment"] + r["short"] + r["bad"] + r["kept"]) for r in training_folder_report(spark, sf001).collect()}
    assert found == {d: (n, n) for d, n in duck.execute("SELECT dataset, count(*) FROM example_lines GROUP BY 1").fetchall()}
