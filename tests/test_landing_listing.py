"""Listing a landing folder by name, empty uploads included."""

from __future__ import annotations

import os

from rxlens.operators.freshness import latest_landed_month
from rxlens.sources.tables import list_landing_files


def test_listing_counts_names_only(spark, scratch):
    folder = os.path.join(scratch, "landing", "hosp-rx")
    os.makedirs(folder)
    # made-up landing files: two months, a backup, an upper-case name and an empty upload in progress
    for name, body in [
        ("HOSP_RX_MONTHLY_202504.csv", "a,b\n"),
        ("HOSP_RX_MONTHLY_202505.csv", "a,b\n"),
        ("HOSP_RX_MONTHLY_202509.csv.bak", "a,b\n"),
        ("HOSP_RX_MONTHLY_202508.CSV", "a,b\n"),
        ("HOSP_RX_MONTHLY_202506.csv", ""),
    ]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    listing = list_landing_files(spark, scratch)
    names = [r["name"] for r in listing.collect()]
    assert "landing/hosp-rx/HOSP_RX_MONTHLY_202506.csv" in names
    assert len(names) == 5
    row = latest_landed_month(listing).first()
    assert (row["landed_month"], row["files"]) == ("202506", 3)


def test_missing_folder_lists_nothing(spark, scratch):
    assert list_landing_files(spark, os.path.join(scratch, "nowhere")).count() == 0
