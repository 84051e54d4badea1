"""Lines written to ZIP archives come back as they were."""
from kestrel.sources.archives import read_zipped_lines, write_zipped_lines


def test_zipped_lines_round_trip(spark, scratch):
    rows = [(name, n, f"{name} ž {n % 7}") for name in ("a.csv", "dir/b c.csv", "ü%2F") for n in range(1, 12001 if name == "a.csv" else 4)]
    rows.append(("empty line", 1, ""))
    write_zipped_lines(spark.createDataFrame(rows[::-1], "name string, n long, value string"), f"{scratch}/zips", "name", "n")
    found = read_zipped_lines(spark, f"{scratch}/zips").collect()
    assert sorted((r.member, r.line_no, r.value) for r in found) == sorted(rows)
    assert {r.member_size for r in found if r.member == "empty line"} == {1}
    assert len({r.archive for r in found}) == 4
