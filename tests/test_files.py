"""Lines of text files and their numbers."""

from bidframe.sources.files import read_lines


def test_line_numbers_follow_the_files_however_they_are_split(spark, scratch_dir):
    for name in ("a", "b"):
        with open(f"{scratch_dir}/{name}.txt", "w") as f:
            f.writelines(f"{name}{i}\n" for i in range(500))
    expect = [f"{name}{i}" for name in ("a", "b") for i in range(500)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "700b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = {r["line_id"]: r["line"] for r in read_lines(spark, scratch_dir).collect()}
            assert [got[i] for i in range(1000)] == expect
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
