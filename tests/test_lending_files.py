"""Small-business lending lines of every layout, written field by field and read back."""

from __future__ import annotations

from panelforge.plans import lending_files


def test_every_layout_is_cut_by_its_kind_and_length(spark):
    # Made-up lines: text fields hold their own name cut to width, numbers their place in the line.
    given, wanted = [], {}
    known = {"table_id": {"area_totals": "A1-1", "disclosures": "D2-1"}, "activity_year": ["1996", "1999", "2010"], "report_level": ["40", "040", "040"]}
    for kind, layouts in lending_files.LAYOUTS.items():
        for era, layout in enumerate(layouts):
            line, row, name = "", {}, f"{'trans' if kind == 'lenders' else kind}_{era}.dat"
            for field, width in layout:
                number = field in lending_files.NUMBERS or field.startswith(("loans_", "amount_k_"))
                value = known["table_id"][kind] if field == "table_id" else known[field][era] if field in ("activity_year", "report_level") else str(len(line) % 9 + 1) if number else field[:width]
                line += value.rjust(width) if number or field == "report_level" else value.ljust(width)
                row[field] = int(value) if number else value.rjust(3, "0") if field == "report_level" else value.strip()
            given.append((name, line))
            wanted[name] = row
    assert len(given) == 8
    odd = [("x_aggr.dat", "A1-1 short"), ("x_aggr.dat", None), ("x_aggr.dat", "Z" * 116), ("trans.dat", "é" * 132)]
    lines = spark.createDataFrame(given + odd, "file_name string, line string")
    for kind in lending_files.LAYOUTS:
        for row in lending_files.cut_lines(lines, kind).collect():
            if row.file_name != "trans.dat":
                expected = wanted.pop(row.file_name)
                assert {k: v for k, v in row.asDict().items() if v is not None and k != "file_name"} == expected
    assert not wanted


def test_history_keeps_every_line(spark, sf_small, tmp_path):
    lines = [spark.read.parquet(f"{sf_small}/{t}.parquet").select("file_name", "line") for t in ("small_business_lines", "lender_lines")]
    odd = spark.createDataFrame([("x_aggr.dat", "A1-1 short"), ("x_aggr.dat", None)], "file_name string, line string")
    every = lines[0].unionByName(lines[1]).unionByName(odd)
    got = lending_files.load_lending_files(spark, every, str(tmp_path))
    rejects = spark.read.parquet(f"{tmp_path}/lending_rejects")
    assert got.count() + rejects.count() == every.count() and got.where("activity_year is null").isEmpty()
    assert rejects.where("line is null or line = 'A1-1 short'").count() == 2
    assert {r.panel for r in got.select("panel").distinct().collect()} == set(lending_files.LAYOUTS)
