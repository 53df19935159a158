"""The command line runs each job from raw text files to text output."""

from __future__ import annotations

import os

import pytest

from quern.__main__ import main
from quern.sources.policy import RejectedLines


def read_text(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f)).read() for f in parts)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_trip_and_keyed(spark, tmp_path):
    header = "VendorID,a,b,c,trip_distance,f,g,h,i,j,k,l,m,n,o,p,q,r,total_amount\n"
    row = "1,2015-01-01 00:00:00,x,1,{d},0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,{t}\n"
    trips = tmp_path / "yellow"
    write(trips / "2015-01" / "a.csv", header + row.format(d="2.5", t="10") + "\n" + row.format(d="2.6", t="20\r"))
    write(trips / "2015-02" / "b.csv", header + row.format(d=".4", t="-4") + row.format(d="3", t="ERR"))
    main(["trip", str(trips), str(tmp_path / "trip_out")])
    assert read_text(tmp_path / "trip_out" / "text") == "3\t15.0\n"
    write(tmp_path / "readings" / "r.txt", "1,2.0\n2,3.5\n1,4\n\nx\n")
    main(["keyed", str(tmp_path / "readings"), str(tmp_path / "keyed_out")])
    assert read_text(tmp_path / "keyed_out" / "text") == "1\t3.0\n2\t3.5\n"


def test_join_add_graph(spark, tmp_path):
    emps = write(tmp_path / "e.txt", "Ann,1,1 Elm St\nBo,2,2 Oak Rd, Apt 3\nCy,9,3 Ash Ct\n")
    depts = write(tmp_path / "d.txt", "Ops,1\nLab,2\nArt,2\n")
    main(["join", emps, depts, str(tmp_path / "join_out")])
    assert sorted(read_text(tmp_path / "join_out" / "text").splitlines()) == [
        "1\tAnn Ops", "2\tBo Art", "2\tBo Lab"]
    m = write(tmp_path / "m" / "m.txt", "0,0,1\n")
    n = write(tmp_path / "n" / "n.txt", "2,3,4\n")
    main(["add", str(tmp_path / "m"), str(tmp_path / "n"), str(tmp_path / "add_out"),
          "--rows", "2", "--cols", "2"])
    assert read_text(tmp_path / "add_out" / "text") == (
        "0\t0\t\n\t1.000\t0.000\n\t0.000\t0.000\n\n" "1\t1\t\n\t0.000\t4.000\n\t0.000\t0.000\n\n")
    write(tmp_path / "graph" / "g.txt", "1,2\n2,1\n5,6\n")
    main(["graph", str(tmp_path / "graph"), str(tmp_path / "graph_out")])
    assert read_text(tmp_path / "graph_out" / "text") == "1\t2\n5\t2\n"
    assert m and n


def test_strict_stops_at_a_bad_line(spark, tmp_path):
    readings = write(tmp_path / "r" / "r.txt", "1,2.0\nx\n")
    with pytest.raises(RejectedLines, match="r.txt:2"):
        main(["keyed", os.path.dirname(readings), str(tmp_path / "out"), "--strict"])
    assert not (tmp_path / "out").exists()
