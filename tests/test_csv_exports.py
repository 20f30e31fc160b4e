"""Export files that name a column twice, reorder columns or have others than expected."""

import os
import tempfile

import pytest

from casametrics.sources.csv_exports import read_csv_exports


def _staged(spark, **files):
    """Made-up export files: name to (header in the manifest, content)."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, (_, content) in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content.encode("latin-1"))
    rows = [(k, "Sold", name, header) for k, (name, (header, _)) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_id long, dataset string, file_name string, header string"), folder


def test_repeated_and_reordered_headers(spark):
    first = 'ListingKey,LivingArea,City,LivingArea\n1,900,"Cañon, ""Old""\nTown",950\n2,,x,7\n'
    second = "City,LivingArea,ListingKey\r\ny,5,3\r\n"
    files, folder = _staged(spark, a=("ListingKey,LivingArea,City,LivingArea_1", first), b=("City,LivingArea,ListingKey", second))
    found = read_csv_exports(spark, files, folder).orderBy("ListingKey").collect()
    assert [(r.ListingKey, r.file_id, r.City, r.LivingArea, r.LivingArea_1) for r in found] == [
        (1, 0, 'Cañon, "Old"\nTown', "900", "950"), (2, 0, "x", None, "7"), (3, 1, "y", "5", None)]


def test_a_file_with_other_columns_is_refused(spark):
    files, folder = _staged(spark, a=("ListingKey,City", "ListingKey,PostalCode\n1,90000\n"))
    with pytest.raises(ValueError, match="PostalCode"):
        read_csv_exports(spark, files, folder)
