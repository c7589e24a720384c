"""Text files written by the test, with odd names, long lines and splits in the middle of lines, read back line by line."""

from __future__ import annotations

import random

from brackish.sources.files import export_lines, numbered_lines, probe_lines_of


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    draw = random.Random(1)
    files = {"a b+c%20é.txt": ["x" * draw.choice([0, 1, 7, 300]) + f"\t{i}" for i in range(5000)], "sub/empty.txt": [], "sub/one": [' "quoted" ', "", "last"], "sub/same": ["again"] * 400}
    for name, lines in files.items():
        path = tmp_path / "in put" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{x}\r\n" if i % 3 == 0 else f"{x}\n" for i, x in enumerate(lines)), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000b")
        found = numbered_lines(spark, str(tmp_path / "in put")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((name, i, x) for name, lines in files.items() for i, x in enumerate(lines))


def test_probe_exports_become_lines_of_the_probe_table(spark, tmp_path):
    # A made-up export.
    (tmp_path / "WQ0000009_77_20230101.tsv").write_text("Datum\tTijd\tT\tC\n2023-01-01\t00:10\t\t 1,27\nsum\t\t\t\n")
    lines = probe_lines_of(export_lines(spark, str(tmp_path), "probe")).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in lines] == [("WQ0000009_77_20230101.tsv", 1, 77, "WQ0000009", "2023-01-01", "00:10", None, " 1,27"),
                                             ("WQ0000009_77_20230101.tsv", 2, 77, "WQ0000009", "sum", None, None, None)]
