"""Loading monthly CSV files: restated months, awkward names and lines that fit no column."""

from decimal import Decimal

import pytest

from rxlens import jobs

HEADER = "period,bnf_code,bnf_name,hospital_trust_code,total_quantity,total_items,total_actual_cost\n"


@pytest.fixture
def landed(spark, scratch, tmp_path):
    folder = tmp_path / "landing" / "hosp-rx"
    folder.mkdir(parents=True)
    # Corrupted lines made up for the test.
    files = {
        "HOSP_RX_MONTHLY_202501.csv": '202501,007,"Two, ""quoted""", RAA ,1.5,2,3.00001\n202501,007,"",,,,\nend of file\n202501,x,y,z,many,2,3\n',
        "HOSP_RX_MONTHLY_202502.csv": "202502,1,first,R,1,1,1\n",
        "HOSP_RX_MONTHLY_202502_v2.csv": '202502,1,"broken\nname\r\n",R,1,1,1\n202502,1,"broken\nname\r\n",R,1,1,1\n',
        "HOSP_RX_MONTHLY_202502_v10.csv": None,
        "HOSP_RX_MONTHLY_202503.csv": "",
        "HOSP_RX_MONTHLY_202504.csv.bak": "202504,1,backup,R,1,1,1\n",
    }
    for name, lines in files.items():
        (folder / name).write_bytes(b"" if lines is None else (HEADER + lines).encode())
    loaded = jobs.load_landed_files(spark, str(tmp_path), table=f"{scratch}/lines", quarantine=f"{scratch}/bad")
    return loaded, spark.read.parquet(f"{scratch}/bad")


def test_values_come_back_as_written(landed):
    rows = sorted(map(tuple, landed[0].collect()), key=str)
    first, second = "HOSP_RX_MONTHLY_202501.csv", "HOSP_RX_MONTHLY_202502_v2.csv"
    assert rows == sorted(
        [
            (202501, "007", 'Two, "quoted"', " RAA ", 1.5, 2, Decimal("3.00001"), first),
            (202501, "007", "", None, None, None, None, first),
            *[(202502, "1", "broken\nname\r\n", "R", 1.0, 1, Decimal("1.00000"), second)] * 2,
        ],
        key=str,
    )


def test_unreadable_lines_are_set_aside(landed):
    bad = {(r.source_file, r.unreadable_line) for r in landed[1].collect()}
    assert bad == {("HOSP_RX_MONTHLY_202501.csv", "end of file"), ("HOSP_RX_MONTHLY_202501.csv", "202501,x,y,z,many,2,3")}


def test_nothing_landed(spark, tmp_path):
    assert jobs.load_landed_files(spark, str(tmp_path)).count() == 0
