"""CSV ingest against a brute-force parser written from the format rules."""

from __future__ import annotations

import re

import duckdb
import pytest

from blotter.plans.ingest import ingest_incident_csv, run_ingest
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.tables import read_text_lines

INT = re.compile(r"^[+-]?\d+$")


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def reference(data_dir: str):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{data_dir}/incident_csv_lines.parquet')"
                      ).fetchall()
    headers = {f: split(line[:-1] if line.endswith("\r") else line) for f, n, line in rows if n == 1}
    good, bad, blank = {}, set(), set()
    for f, n, line in rows:
        if n == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text.strip(" ") == "":
            blank.add((f, n))
            continue
        vals = split(text)
        ok = len(vals) == 13
        rec = {}
        for name, dtype, header in INCIDENT_COLUMNS:
            h = headers[f]
            v = vals[h.index(header)] if header in h and h.index(header) < len(vals) else None
            v = None if v in (None, "") else v
            if name == "incident_id":
                ok = ok and v is not None and bool(INT.match(v)) and -2**63 <= int(v) < 2**63
                v = int(v) if v is not None and INT.match(v) else None
            elif name in ("time_occurred", "area_id", "category_code", "victim_age") and v is not None:
                ok = ok and bool(INT.match(v)) and -2**31 <= int(v) < 2**31
                v = int(v) if INT.match(v) else None
            rec[name] = v
        if ok:
            good[(f, n)] = rec
        else:
            bad.add((f, n))
    return good, bad, blank


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_reference(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    good, bad, blank = reference(data_dir)
    got = {(r["file_name"], r["line_no"]): r for r in ingest_incident_csv(spark, data_dir).collect()}
    assert set(got) == set(good)
    for k, rec in good.items():
        for c, v in rec.items():
            assert got[k][c] == v, (k, c, got[k][c], v)
    run_ingest(spark, data_dir, str(tmp_path / "out"))
    counts = spark.read.parquet(str(tmp_path / "out" / "line_counts")).collect()
    assert sum(r["good"] for r in counts) == len(good)
    assert sum(r["bad"] for r in counts) == len(bad)
    assert sum(r["blank"] for r in counts) == len(blank)
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert {(r["file_name"], r["line_no"]) for r in q.collect()} == bad


def test_quoted_fields_and_odd_lines(spark):
    header = ("DR Number,Date Reported,Date Occurred,Time Occurred,Area ID,Area Name,Crime Code,"
              "Crime Code Description,Victim Age,Victim Sex,Premise Description,Address,Location ")
    # Made-up lines for the test: quoting, a carriage return, a blank line,
    # words in an integer column and a missing incident number.
    lines = [
        header,
        '1,01/02/2015,01/01/2015,1200,1,Old Town,624,"ASSAULT, SIMPLE",30,F,"THE ""BIG"" SHOP",1 MAIN ST,"(1.5, 2.5)"\r',
        "",
        "2,01/02/2015,01/01/2015,N/A,1,Old Town,624,X,30,F,P,A,L",
        ",01/02/2015,01/01/2015,5,1,Old Town,624,X,30,F,P,A,L",
        "3,,,,,,,,,,,,",
    ]
    df = spark.createDataFrame([(i + 1, "f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    from blotter.sources.csv_lines import good_rows, parse_csv_lines
    parsed = parse_csv_lines(df)
    status = {r["line_no"]: r["status"] for r in parsed.collect()}
    assert status == {2: "good", 3: "blank", 4: "bad", 5: "bad", 6: "good"}
    row = [r for r in good_rows(parsed).collect() if r["line_no"] == 2][0]
    assert row["category"] == "ASSAULT, SIMPLE" and row["premise"] == 'THE "BIG" SHOP'
    assert row["location"] == "(1.5, 2.5)" and row["time_occurred"] == 1200
    empty = [r for r in good_rows(parsed).collect() if r["line_no"] == 6][0]
    assert empty["incident_id"] == 3 and empty["area"] is None and empty["victim_age"] is None


def test_lines_of_split_files_are_numbered(spark, tmp_path):
    texts = {f"{n}.csv": [f"{n} line {k}" + "x" * (k % 40) + "\r" * (k % 2) for k in range(n)] for n in (1, 7, 900)}
    for name, lines in texts.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            file.write("\ufeff" * (name == "7.csv") + "\n".join(lines) + "\n" * (name != "1.csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = read_text_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 10
        found = {(r.file_name.split("/")[-1], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(name, k + 1): line for name, lines in texts.items() for k, line in enumerate(lines)}
