"""Line parsers on small hand-made rows, including malformed ones."""

from bidframe.sources import lines
from bidframe.sources.delimited import PASSENGER_FIELDS, parse_quoted_csv


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(cols[0]).collect()]


def test_libsvm_skips_blank_and_comment_lines_and_shifts_indices(spark):
    df = spark.createDataFrame(
        [(1, "0.5 1:2.0 3:-1"), (2, "   "), (3, "# exported batch"), (4, " -1 2:4 10:0.25 "), (5, "x 1:1")],
        "line_id long, line string")
    out = lines.parse_libsvm(df)
    got = rows(out, "line_id", "label", "size", "indices", "values")
    assert got == [(1, 0.5, 10, [0, 2], [2.0, -1.0]), (4, -1.0, 10, [1, 9], [4.0, 0.25])]


def test_feature_ids_keep_zero_unsorted_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, "1 5:1 0:1 5:1 12:1"), (2, ""), (3, "  0 7:1")], "line_id long, line string")
    got = rows(lines.parse_feature_ids(df), "line_id", "label", "ids")
    assert got == [(1, 1.0, [5, 0, 5, 12]), (3, 0.0, [7])]


def test_labeled_layouts(spark):
    tumor = spark.createDataFrame([(1, "1,2,3"), (2, "0,a,3"), (3, "")], "line_id long, line string")
    assert rows(lines.parse_labeled(tumor, "tumor"), "line_id", "label", "features") == [(1, 1.0, [2.0, 3.0])]
    credit = spark.createDataFrame([(1, "  3  4 2"), (2, " 1   5 1 ")], "line_id long, line string")
    assert rows(lines.parse_labeled(credit, "credit"), "line_id", "label", "features") == [
        (1, 1.0, [3.0, 4.0]), (2, 0.0, [1.0, 5.0])]
    housing = spark.createDataFrame([(1, "1.5,-1 2  3"), (2, "2.0 1 2")], "line_id long, line string")
    assert rows(lines.parse_labeled(housing, "housing"), "line_id", "label", "features") == [
        (1, 1.5, [-1.0, 2.0, 3.0])]
    digits = spark.createDataFrame([(1, "0.5,1.5,7")], "line_id long, line string")
    assert rows(lines.parse_labeled(digits, "digits"), "line_id", "label", "features") == [(1, 7.0, [0.5, 1.5])]


def test_vectors_ignore_doubled_spaces(spark):
    df = spark.createDataFrame([(1, "1  2 3"), (2, " 4 5\t6 "), (3, "7 x")], "line_id long, line string")
    assert rows(lines.parse_vectors(df), "line_id", "values") == [(1, [1.0, 2.0, 3.0]), (2, [4.0, 5.0, 6.0])]


def test_labeled_points(spark):
    df = spark.createDataFrame([(1, "(1.5,[1,2])"), (2, "(2,[a,1])"), (3, "1.5,[1,2]")], "line_id long, line string")
    assert rows(lines.parse_labeled_point(df), "line_id", "label", "features") == [(1, 1.5, [1.0, 2.0])]


def test_ratings_skip_blank_comment_and_malformed(spark):
    df = spark.createDataFrame(
        [(1, " 7::12::4 "), (2, "7::13::4.5"), (3, "#7::1::1"), (4, ""), (5, "7::14"), (6, "x::1::2"),
         (7, "7::12::4 ")], "event_seq long, line string")
    got = rows(lines.parse_ratings(df), "event_seq", "user_id", "item_id", "rating")
    assert got == [(1, 7, 12, 4.0), (2, 7, 13, 4.5), (7, 7, 12, 4.0)]


def test_quoted_csv_unquotes_and_keeps_empty_fields(spark):
    # Passenger lines are made up for the test.
    df = spark.createDataFrame(
        [(1, '1,0,3,"Doe, Mr. ""Jo""",male,,0,0,A1,7.25,,S'), (2, '2,1,1,"Roe, Ms. Al",female,0.5,1,0,B2,,C9,')],
        "line_no long, line string")
    out = parse_quoted_csv(df, PASSENGER_FIELDS).orderBy("line_no").collect()
    assert out[0]["name"] == 'Doe, Mr. "Jo"'
    assert out[0]["age"] is None and out[0]["cabin"] is None and out[0]["embarked"] == "S"
    assert out[1]["age"] == "0.5" and out[1]["fare"] is None and out[1]["embarked"] is None


def test_only_decimal_text_is_a_number(spark):
    from bidframe.functions.text import number

    texts = ["1d", "2f", "Infinity", "NaN", "", None, "1e3", " -2.5 ", ".5", "7."]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(number(rows.t)).collect()] == [None] * 6 + [1000.0, -2.5, 0.5, 7.0]


def test_a_rating_line_is_split_once(spark, capsys):
    lines.parse_ratings(spark.createDataFrame([(1, "1::2::3")], "event_seq long, line string")).explain()
    assert capsys.readouterr().out.count("split(") == 1
