"""Staging-quality reports on small tables made up for these tests."""

import datetime as dt

from casametrics.operators import staging_checks

FILES = "board string, dataset string, period string, variant string, file_id long, file_name string, staged_at timestamp_ntz"


def _files(spark, *rows):
    day = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(*r, f"f{r[-1]}", day + dt.timedelta(days=r[-1])) for r in rows], FILES)


def test_board_file_health_counts_missing_months_and_lines(spark):
    files = _files(spark, ("A", "Listing", "202401", "plain", 2), ("A", "Listing", "202401", "filled", 1),
                   ("A", "Listing", "202402", "draft", 3), ("A", "Listing", "202312", "plain", 4))
    lines = spark.createDataFrame([("Listing", 1), ("Listing", 1), ("Sold", 2), ("Listing", 9)], "dataset string, file_id long")
    found = {r.dataset: r for r in staging_checks.board_file_health(files, lines, "202401", "202403").collect()}
    listing, sold = found["Listing"], found["Sold"]
    assert (listing.file_count, listing.line_count) == (4, 2)
    assert (listing.missing_months, listing.filled_months) == (["202402", "202403"], ["202401"])
    assert [tuple(x) for x in listing.lines_per_file] == [(1, "f1", 2), (2, "f2", 0), (3, "f3", 0), (4, "f4", 0)]
    assert (sold.file_count, sold.line_count, sold.lines_per_file, sold.filled_months) == (0, 0, [], [])
    assert sold.missing_months == ["202401", "202402", "202403"]


def test_filled_export_changes_compare_the_latest_files(spark):
    files = _files(spark, ("A", "Sold", "202401", "plain", 1), ("A", "Sold", "202401", "plain", 2),
                   ("A", "Sold", "202401", "filled", 3), ("A", "Sold", "202402", "plain", 4))
    lines = spark.createDataFrame([
        ("Sold", 1, 10, "old", 1.0), ("Sold", 2, 10, None, 1.0), ("Sold", 2, 11, "x", 2.0), ("Sold", 2, 11, "x", 2.0),
        ("Sold", 2, 12, "gone", 3.0), ("Sold", 3, 10, "new", None), ("Sold", 3, 11, "X", 2.0), ("Sold", 3, 13, "y", 4.0),
        ("Sold", 4, 10, "z", 9.0),
    ], "dataset string, file_id long, ListingKey long, City string, price double")
    found = {r.column_name: (r.filled_in, r.emptied, r.changed)
             for r in staging_checks.filled_export_changes(files, lines).collect()}
    assert found == {"ListingKey": (1, 1, 0), "City": (1, 0, 1), "price": (0, 1, 0)}


def test_spellings_of_a_city_get_one_name(spark):
    wrong = "Cañada".encode().decode("latin-1")
    cities = ["Cañada"] * 3 + [wrong, " CAÑADA ", "Canada", "San  Jose", "san jose", "Reno\n", None, "Łódź"]
    rows = spark.createDataFrame([(c,) for c in cities], "City string")
    found = {r.City: (r.row_count, r.standard_name) for r in staging_checks.standard_city_names(rows).collect()}
    assert found == {
        "Cañada": (3, "Cañada"), wrong: (1, "Cañada"), " CAÑADA ": (1, "Cañada"), "Canada": (1, "Canada"),
        "San  Jose": (1, "San Jose"), "san jose": (1, "San Jose"), "Reno\n": (1, "Reno"), "Łódź": (1, "Łódź"),
    }
